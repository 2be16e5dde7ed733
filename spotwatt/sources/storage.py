"""Hadoop file system helpers and scratch storage that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_scratch_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str], str] = {}
_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for the path."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of one data file at or under the path, skipping markers and checksums, without a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def find_first_existing_path(
    spark: SparkSession, candidates: str | Sequence[str], input_name: str
) -> str:
    """Return the first candidate path that exists, or raise ``FileNotFoundError`` mentioning ``input_name``."""
    paths = [candidates] if isinstance(candidates, str) else list(candidates)
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"no {input_name} at {' or '.join(paths)}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker file that records a completed step."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir or _create_temp_dir(spark))
        return checkpoint_dir or sc.getCheckpointDir()


def _create_temp_dir(spark: SparkSession) -> str:
    """Create a local temporary directory that is deleted when the application exits."""
    temp_dir = tempfile.mkdtemp(prefix="spotwatt-")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _get_app_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root in the shared directory, created on first use and deleted on exit."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            root = f"{shared_dir.rstrip('/')}/spotwatt-{uuid.uuid4().hex}"
            fs, hadoop_path = _resolve_hadoop_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[cache_key] = root
        return _scratch_roots[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, scoped to the application or enclosing ``temporary_scratch``."""
    return f"{_temporary_root.get() or _get_app_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so that they do not accumulate in streaming jobs."""
    root = new_scratch_path(spark, "temporary")
    token = _temporary_root.set(root)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        remove_owned_dir(spark, root)


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str, plain_encoding: bool = False) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    This truncates lineage like a checkpoint while still allowing column pruning and predicate pushdown.
    ``plain_encoding`` disables dictionary encoding, which makes measurement data larger but much faster to write.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(
        **({"parquet.enable.dictionary": "false"} if plain_encoding else {})
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or scores, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
