"""The ``warc`` Spark data source for reading and writing web archives.

Every column except ``payload`` maps to a header by name (``target_uri`` to ``WARC-Target-URI``, and so on for any
column in the schema) and is read as a string or an integer. Predicates on these columns are pushed down and
evaluated on the headers alone. Non-matching records are skipped, and no blocks are read if the schema has no
``payload``. The payload of an HTTP record is its entity body.

Paths are opened with PyArrow, so they can be local or on any file system it supports.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from spotwatt.llm.warc_records import (
    Headers,
    serialize_record,
    extract_http_body,
    scan_records,
)

RECORD_SCHEMA = """record_type STRING, record_id STRING, date STRING, target_uri STRING, payload_digest STRING,
    refers_to STRING, content_type STRING, content_length BIGINT, payload BINARY"""

_HEADER_NAME_OVERRIDES = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_BATCH_BYTES = 8 * 1024**2
_DEFAULT_BYTES = 128 * 1024**2

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """Reads a file or all ``.warc`` and ``.warc.gz`` files under a directory, and appends files to a directory.

    Options: ``partitionBytes`` (target partition size when combining small files), ``fileBytes`` (size at which a
    write task rolls over to a new file) and ``compression`` (``gzip`` or ``none``). Writing requires a binary
    ``block`` column.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", _DEFAULT_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only appended to; write to a new folder instead"
            )
        compress = {"gzip": True, "none": False}[
            self.options.get("compression", "gzip")
        ]
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", _DEFAULT_BYTES)),
        )


class WarcReader(api.DataSourceReader):
    """Assigns whole files to each task and decodes only the blocks that the query needs."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path = path
        self.partition_bytes = partition_bytes
        self.schema = to_arrow_schema(schema)
        self.headers = {
            field.name: (
                _header_name(field.name).lower(),
                isinstance(field.dataType, IntegralType),
            )
            for field in schema
            if field.name != "payload"
        }
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self.filters = [
            predicate for predicate in filters if self._can_decide(predicate)
        ]
        return [predicate for predicate in filters if not self._can_decide(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack the files, largest first, into partitions of about ``partitionBytes``."""
        filesystem, root = _resolve_filesystem(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, n_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and n_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                n_bytes = 0
            file_groups[-1].append(file.path)
            n_bytes += file.size
        return [api.InputPartition(group) for group in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's records that match the pushed filters, in batches of bounded size."""
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            n_bytes += 1024 + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _can_decide(self, predicate: api.Filter) -> bool:
        if isinstance(predicate, api.Not):
            return self._can_decide(predicate.child)
        is_supported = isinstance(
            predicate, (*_COMPARISONS, api.IsNull, api.IsNotNull, api.EqualNullSafe)
        )
        return is_supported and ".".join(predicate.attribute) in self.headers

    def _read_file(self, path: str) -> Iterator[dict[str, Any]]:
        with io.BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), 256 * 1024
        ) as file:
            try:
                for headers, read_block in scan_records(file):
                    row = {
                        name: _parse_header_value(headers.get(header), is_integer)
                        for name, (header, is_integer) in self.headers.items()
                    }
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        yield row | self._payload(headers, read_block)
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"can't read {path}: {error}") from error

    def _payload(
        self, headers: Headers, read_block: Callable[[], bytes]
    ) -> dict[str, bytes]:
        if len(self.headers) == len(self.schema):
            return {}
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        return {"payload": extract_http_body(read_block()) if is_http else read_block()}


@dataclass
class WrittenFiles(api.WriterCommitMessage):
    """Commit message listing the ``.pending`` files written by one task."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes ``.pending`` files, which readers ignore, and renames those of successful tasks on commit.

    Output from failed or duplicate task attempts is therefore never visible.
    """

    def __init__(self, path: str, compress: bool, file_bytes: int):
        self.path = path
        self.compress = compress
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Write a task's rows, omitting null headers."""
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        records, paths = self._records(iterator), []
        for first_record in records:
            paths.append(
                f"{root}/{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}.pending"
            )
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=1024**2
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        """Rename the pending files to their final names."""
        filesystem, root = _resolve_filesystem(self.path)
        filesystem.create_dir(root)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.move(path, path.removesuffix(".pending"))

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Delete the pending files written by this job's completed tasks."""
        filesystem, _ = _resolve_filesystem(self.path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _records(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            fields = batch.drop_columns("block")
            fields = fields.rename_columns(
                [_header_name(name) for name in fields.schema.names]
            )
            for values, block in zip(fields.to_pylist(), batch["block"]):
                headers = {
                    name: str(value)
                    for name, value in values.items()
                    if value is not None
                }
                yield serialize_record(headers, block.as_py() or b"", self.compress)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )


def _header_name(column: str) -> str:
    words = [
        word.upper() if word in ("id", "uri", "ip") else word.title()
        for word in column.split("_")
    ]
    return _HEADER_NAME_OVERRIDES.get(column) or "-".join(["WARC", *words])


def _parse_header_value(value: str | None, is_integer: bool) -> str | int | None:
    if value is None or not is_integer:
        return value
    return int(value) if value.removeprefix("-").isdecimal() else None


def _evaluate_filter(predicate: api.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
