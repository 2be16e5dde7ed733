import gzip
import io

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spotwatt.llm.warc import archive_pages, read_records, register_warc, restore_pages
from spotwatt.llm.warc_records import serialize_record, extract_http_body, scan_records
from spotwatt.llm.warc_source import WarcReader
from tests.llm.corpora import sort_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, payload STRING"


def make_warc_record(record_type, page_id, block, compress=True):
    page_id_header = {} if page_id is None else {"WARC-Page-ID": str(page_id)}
    return serialize_record(
        {"WARC-Type": record_type} | page_id_header, block, compress
    )


def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, either_size
):
    # One page body and one URL are crafted to simulate WARC header injection.
    large = "é" * 500
    small = "x" * 999
    injected = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 20_000
    rows = [
        (1, "a:1", large),
        (9, "a:9", large),
        (9, "a:9", large),
        (None, "a:0", large),
    ]
    rows += [(2, None, small), (3, "b", small)]
    rows += [(4, "c\r\nWARC-Type: x", None), (5, "d", ""), (6, "e", injected)]
    archive_pages(
        spark.createDataFrame([(*row, "clash") for row in rows], PAGE_SCHEMA),
        str(tmp_path),
    )
    expected = [(1, "a:1", "revisit", 9, large), (None, "a:0", "revisit", 9, large)]
    expected += [(9, "a:9", "response", None, large)] * 2 + [
        (6, "e", "response", None, injected)
    ]
    expected += [
        (2, "about:blank", "response", None, small),
        (3, "b", "response", None, small),
    ]
    expected += [
        (4, "c%0D%0AWARC-Type: x", "response", None, ""),
        (5, "d", "response", None, ""),
    ]
    restored_df = restore_pages(spark, tmp_path.as_uri(), col("payload").cast("string"))
    assert sort_rows(restored_df.collect()) == sort_rows(expected)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\n")
        and decompressed.count(large.encode()) == 2
    )


def test_filtered_or_pruned_blocks_are_not_decompressed(spark, tmp_path):
    # Corrupt the end of this record's block so that decompressing it fails.
    corrupt_record = bytearray(
        make_warc_record("resource", 2, b"".join(b"%d" % (i**3) for i in range(9000)))
    )
    corrupt_record[-300:-200] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        make_warc_record("response", 1, b"one")
        + corrupt_record
        + make_warc_record("response", None, b"three")
    )
    (tmp_path / "b.warc.gz.pending").write_bytes(
        make_warc_record("response", 4, b"of a lost task")
    )
    schema = "record_type STRING, page_id BIGINT, payload BINARY"
    responses_df = read_records(
        spark, str(tmp_path), schema, col("record_type") == "response"
    )
    assert responses_df.where(col("page_id") == 1).count() == 1
    assert [row.payload for row in responses_df.collect()] == [b"one", b"three"]
    assert read_records(spark, str(tmp_path), "page_id BIGINT").count() == 3
    with pytest.raises(Exception, match="can't read"):
        read_records(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize(
    "condition, expected",
    [
        (api.GreaterThan(("page_id",), 2), [10]),
        (api.Not(api.EqualTo(("page_id",), 2)), [10]),
        (api.Not(api.In(("page_id",), (2, None))), []),
        (api.Not(api.EqualNullSafe(("page_id",), 2)), [10, None]),
        (api.IsNull(("page_id",)), [None]),
        (api.StringStartsWith(("record_type",), "res"), [2, None]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(spark, tmp_path, condition, expected):
    headers = [("response", 2), ("revisit", 10), ("resource", None)]
    (tmp_path / "a.warc").write_bytes(
        b"".join(make_warc_record(*header, b"", False) for header in headers)
    )
    reader = WarcReader(
        str(tmp_path),
        StructType.fromDDL("record_type STRING, page_id BIGINT, payload BINARY"),
        100,
    )
    payload_filter = api.IsNotNull(("payload",))
    assert list(reader.pushFilters([condition, payload_filter])) == [payload_filter]
    [partition] = reader.partitions()
    assert [
        page_id
        for batch in reader.read(partition)
        for page_id in batch["page_id"].to_pylist()
    ] == expected


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    register_warc(spark)
    records_df = spark.range(0, 6, 1, 1).select(
        lit("resource").alias("record_type"), lit(bytes(1000)).alias("block")
    )
    records_df.write.format("warc").mode("append").save(
        str(tmp_path), fileBytes=1000, compression="none"
    )
    reader = WarcReader(str(tmp_path), StructType.fromDDL("record_type STRING"), 2500)
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda parts: gzip.compress(b"".join(parts)),
        lambda parts: b"".join(map(gzip.compress, parts)),
    ],
)
def test_reads_third_party_archives(pack):
    folded_header_record = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: two\r\n\tlines\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    records = scan_records(
        io.BytesIO(
            pack(
                [
                    make_warc_record("resource", 1, b"skipped", False),
                    folded_header_record,
                ]
            )
        )
    )
    assert [
        (headers["note"], read_block())
        for headers, read_block in records
        if "note" in headers
    ] == [("two lines", b"hi")]


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_archive_raises(compress):
    with pytest.raises(ValueError):
        list(
            scan_records(
                io.BytesIO(
                    make_warc_record("resource", 1, b"0123456789", compress)[:-8]
                )
            )
        )


def test_decodes_chunked_http_body():
    assert (
        extract_http_body(
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
        )
        == b"abc"
    )


def test_empty_table(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"))
    assert restore_pages(spark, str(tmp_path / "new")).count() == 0
