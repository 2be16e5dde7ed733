"""Archive web pages as WARC files with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    inline,
    isnotnull,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    when,
)

from spotwatt.llm.staging import broadcast_if_small, store
from spotwatt.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from spotwatt.sources.storage import get_file_count_and_size

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_HEADERS = "record_type STRING, record_id STRING, page_id BIGINT, target_uri STRING, refers_to STRING"
_PARTITION_BYTES = (1024**2, 128 * 1024**2)


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable the filter pushdown it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources through the calling thread's active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_records(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | None = None,
) -> DataFrame:
    """Read the WARC records at ``path``. Header predicates in ``where`` are evaluated before any block is read."""
    register_warc(spark)
    min_bytes, max_bytes = _PARTITION_BYTES
    target_bytes = get_file_count_and_size(spark, path)[1] // (
        2 * spark.sparkContext.defaultParallelism
    )
    records = (
        spark.read.format("warc")
        .schema(schema)
        .load(path, partitionBytes=min(max(target_bytes, min_bytes), max_bytes))
    )
    records = records if where is None else records.where(where)
    # Spark caches one reader per load, so filters pushed down by one query on this DataFrame would leak into the
    # next. The generator acts as a pushdown barrier for any later filters.
    return records.select(inline(array(struct("*"))))


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per row (``page_id``, ``url``, ``html``) to ``path`` without shuffling the pages.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the highest ``page_id`` is written as a response and the rest as revisit records. Rows
    tied for the highest are all responses, and a null ``page_id`` sorts lowest. A null URL becomes ``about:blank``.
    """
    register_warc(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        "page_id",
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since the WARC payload digest (SHA-1) is vulnerable to collision attacks.
    rows = rows.withColumns(
        {"n_bytes": octet_length("payload"), "content": sha2("payload", 256)}
    )
    rows = rows.withColumn("record_id", _record_id())
    groups = rows.where(col("n_bytes") >= min_revisit_bytes).groupBy("content")
    canonical_record = F.max(struct("page_id", "record_id", "url"))
    groups = groups.agg(
        canonical_record.alias("original"), count("*").alias("n_copies")
    )
    originals = store(groups.where(col("n_copies") > 1).drop("n_copies"), "originals")

    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    http_head = format_string(_HTTP_HEAD, "n_bytes").cast("binary")
    records = rows.join(broadcast_if_small(originals), "content", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        date.alias("date"),
        col("url").alias("target_uri"),
        "page_id",
        concat(lit("sha1:"), sha1("payload")).alias("payload_digest"),
        when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        when(is_revisit, col("original.url")).alias("refers_to_target_uri"),
        when(is_revisit, date).alias("refers_to_date"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(is_revisit, http_head)
        .otherwise(concat(http_head, "payload"))
        .alias("block"),
    )
    records.write.format("warc").mode("append").save(path)


def restore_pages(
    spark: SparkSession, path: str, content: Column | None = None
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` (a ``page_id``) and ``content``.

    A revisit record resolves to the content of the response it refers to, or null if that response is not under
    ``path``. ``content`` defaults to ``payload`` but can be any expression over it, such as a summary, and is
    evaluated before the join with the revisit records.
    """
    record_type = col("record_type")
    responses = read_records(
        spark, path, f"{_PAGE_HEADERS}, payload BINARY", record_type == "response"
    )
    responses = responses.withColumn(
        "content", col("payload") if content is None else content
    ).drop("payload")
    responses = store(responses, "responses")
    revisits = store(
        read_records(spark, path, _PAGE_HEADERS, record_type == "revisit"), "revisits"
    )

    referenced_ids = broadcast_if_small(
        store(revisits.select(col("refers_to").alias("record_id")).distinct(), "wanted")
    )
    originals = responses.join(referenced_ids, "record_id", "left_semi").select(
        "record_id", "page_id", "content"
    )
    originals = store(
        originals.dropDuplicates(["record_id"]).toDF(
            "refers_to", "original_id", "content"
        ),
        "originals",
    )
    page_cols = "page_id", col("target_uri").alias("url"), "record_type"
    resolved = revisits.join(broadcast_if_small(originals), "refers_to", "left").select(
        *page_cols, "original_id", "content"
    )
    return responses.select(
        *page_cols, lit(None).cast("long").alias("refers_to"), "content"
    ).union(resolved)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write the same record ids."""
    digest = md5(concat_ws(" ", "content", col("page_id").cast("string"), "url"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
