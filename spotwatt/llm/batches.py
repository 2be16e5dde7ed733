"""Helpers for sizing Arrow batches and processing many small groups in NumPy without a UDF call per group."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT_BATCH_BYTES = 6 * 1024**2
_BUFFER_BYTES = 4 * 1024**2

Group = dict[str, np.ndarray]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches that the session sends to Python workers.

    By default a text batch can reach 64 MB, and the executor and each of its workers retain several copies off-heap.
    The setting must remain in effect after this call, because the plans that need it are evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _TEXT_BATCH_BYTES)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition so that no contiguous group is split, and yield each batch with its group boundaries."""
    buffer, buffered_bytes, flush_threshold = [], 0, _BUFFER_BYTES
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_threshold:
            combined_batch = pa.concat_batches(buffer)
            group_starts = find_group_starts(combined_batch)
            if len(group_starts) > 1:
                yield combined_batch.slice(0, group_starts[-1]), group_starts
            buffer = [combined_batch.slice(group_starts[-1])]
            buffered_bytes = buffer[0].nbytes
            flush_threshold = max(_BUFFER_BYTES, 2 * buffered_bytes)
    if any(len(batch) for batch in buffer):
        combined_batch = pa.concat_batches(buffer)
        yield combined_batch, np.append(
            find_group_starts(combined_batch), len(combined_batch)
        )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: Callable[[Group], Sequence[np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Group the rows by ``keys`` and apply ``func`` to each group. The caller must ensure group sizes are bounded.

    ``func`` receives one array per input column and returns one array per column of ``schema_ddl``, with NaN for null.
    Columns must hold numbers or numeric lists. Lists must have equal length within a group and are passed as a matrix.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        key_arrays = [batch[key].to_numpy() for key in keys]
        return np.flatnonzero(
            np.append(
                True,
                np.any([values[1:] != values[:-1] for values in key_arrays], axis=0),
            )
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(batches, find_group_starts):
            slicers = {
                name: _make_column_slicer(batch[name]) for name in batch.schema.names
            }
            spans = zip(boundaries[:-1].tolist(), boundaries[1:].tolist())
            results = [
                func({name: slicer(*span) for name, slicer in slicers.items()})
                for span in spans
            ]
            columns = [
                pa.array(np.concatenate(chunks), from_pandas=True)
                for chunks in zip(*results)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, order_by)
        .mapInArrow(process_partition, schema)
    )


def _make_column_slicer(column: pa.Array) -> Callable[[int, int], np.ndarray]:
    if not pa.types.is_list(column.type):
        values = column.to_numpy(zero_copy_only=False)
        return lambda start, end: values[start:end]
    values, offsets = (
        column.values.to_numpy(zero_copy_only=False),
        column.offsets.to_numpy(),
    )
    return lambda start, end: values[offsets[start] : offsets[end]].reshape(
        end - start, -1
    )
