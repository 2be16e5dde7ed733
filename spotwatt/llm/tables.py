"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.sources.storage import get_file_count_and_size, find_first_existing_path
from spotwatt.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": None,
}

# A single file in this size range usually has one row group, so only one task can scan it.
_UNSPLIT_BYTES = range(1024**2, 64 * 1024**2)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. Embeddings keep their stored type, which may be single or double precision."""
    path = find_first_existing_path(spark, table_path(data_dir, table_name), table_name)
    df = (
        spark.read.schema(SCHEMAS[table_name]) if SCHEMAS[table_name] else spark.read
    ).parquet(path)
    n_files, n_bytes = get_file_count_and_size(spark, path)
    if n_files == 1 and n_bytes in _UNSPLIT_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
