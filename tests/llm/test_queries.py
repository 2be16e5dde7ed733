"""End-to-end tests of the built-in queries and pipeline against reference SQL, brute force and held-out labels."""

import hashlib
import os
import struct
import zlib
from itertools import combinations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spotwatt.llm import queries, queries_sql
from spotwatt.llm.staging import store
from spotwatt.llm.tables import SCHEMAS, read_corpus_table
from spotwatt.sources.tables import table_path
from tests.llm.corpora import (
    simhash,
    find_connected_components,
    deduplicate_lines_brute_force,
)
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
}


def of(*query_fns):
    return pytest.mark.parametrize("query", query_fns)


@pytest.fixture(scope="module")
def results(start_queries, small_data):
    return start_queries(small_data)


@pytest.fixture
def found(results, query):
    pdf = results[query].result().to_pandas()
    return pdf.set_index(pdf.columns[0], verify_integrity=True).sort_index()


@pytest.fixture(scope="module")
def tables(small_data):
    raw_tables = {
        name: pd.read_parquet(table_path(small_data, name)) for name in SCHEMAS
    }
    return {
        name: pdf.set_index(pdf.columns[0]).sort_index()
        for name, pdf in raw_tables.items()
    }


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@of(*REFERENCE_SQL)
def test_query_matches_reference_sql(results, tables, query):
    with duckdb.connect() as connection:
        for name, pdf in tables.items():
            connection.register(name, pa.Table.from_pandas(pdf.reset_index()))
        assert_same_rows(
            results[query].result(), pa.table(connection.sql(REFERENCE_SQL[query]))
        )


@of(queries.toxicity_scores)
def test_detects_toxicity_in_held_out_documents(found, tables):
    assert list(found["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in tables["documents"].index
    ]
    held_out = found[found["held_out"]].join(tables["labels"], how="inner")
    positive_rate_by_label = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rate_by_label[0] < 0.03 and positive_rate_by_label[1] >= 0.5


@of(queries.page_languages)
def test_detected_language_matches_url_path(found, tables):
    url_language = tables["pages"]["url"].str.split("/").str[3]
    assert (found["text_language"] == url_language).mean() > 0.9
    assert (found["language"] == url_language).mean() >= (
        found["text_language"] == url_language
    ).mean()


@of(queries.deduplicated_lines)
def test_removes_duplicate_lines(found, tables):
    lines = found["text"].str.split("\n").explode()
    assert not lines[lines.str.strip() != ""].duplicated().any()
    assert (
        found["text"].eq(tables["documents"]["text"]).equals(found["n_removed"].eq(0))
    )


@of(queries.simhash_groups)
def test_simhash_groups_match_brute_force(found, tables):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in tables["documents"]["text"].items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert found["fingerprint"].to_dict() == {
        doc_id: f"{value:016x}" for doc_id, value in fingerprints.items()
    }
    assert found["component_id"].to_dict() == find_connected_components(
        fingerprints, edges
    )


@of(queries.source_mixture)
def test_mixture_matches_target_marginals(found):
    for dimension, exponent in queries.MIXTURE_TARGETS.items():
        weights = found.groupby(dimension)["n_tokens"].sum() ** exponent
        expected_shares = (found["n_tokens"] * found["probability"]).groupby(
            found[dimension]
        ).sum() / found["n_tokens"].sum()
        np.testing.assert_allclose(
            expected_shares, queries.MIXTURE_SHARE * weights / weights.sum(), rtol=0.01
        )


@of(queries.embedding_groups)
def test_embedding_neighbor_counts_match_brute_force(found, tables):
    vectors = np.stack(tables["embeddings"]["embedding"]).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert list(found["n_links"]) == list(
        (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    )


@of(queries.bpe_round_trip)
def test_token_digests_match_reference_tokenizer(found, tables, tokenizer):
    for row, text in zip(
        found.itertuples(index=False), tables["documents"]["text"], strict=True
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        assert row == (len(ids), *digests)


@of(queries.url_verdicts)
def test_url_verdict_uses_longest_matching_configured_rule(found, tables):
    for row, url in zip(found.itertuples(), tables["pages"]["url"], strict=True):
        assert f"://{row.host}{row.path}" in url.lower()
        matching_rules = {
            host + path: verdict
            for host, path, verdict in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "allow" if row.mined_rule is None else "block"
        )


@of(corpus_pipeline.run)
def test_pipeline_outputs_tokenized_subset_of_documents(found, tables):
    assert 0.3 < len(found) / len(tables["documents"]) < 0.7
    assert found["tokens"].map(len).eq(4 * found["n_tokens"]).all()


def test_stage_outputs_propagate_downstream_with_edge_case_rows(
    spark, tiny_data, tokenizer
):
    duplicate_row = (9003, "one repeated row", "en", "src0", 16)
    long_text = " ".join(f"w{i}" for i in range(40_000))
    edge_cases = [
        (None, "no id", None, None, None),
        (9001, None, None, None, None),
        (9002, "", "en", "src0", 0),
    ]
    edge_cases += [
        duplicate_row,
        duplicate_row,
        (9004, long_text, "en", "src0", len(long_text)),
    ]
    docs = read_corpus_table(spark, tiny_data, "documents").union(
        spark.createDataFrame(edge_cases, SCHEMAS["documents"])
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["row", "score", "n_removed", "text_hash", "topic", "ids"], docs["lang"]
        )
    )
    columns = docs.columns
    stage_rows = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, tiny_data), name)
        stage_rows.append(docs.collect())

    raw, non_toxic, line_deduped, doc_deduped, sampled = (
        {row.doc_id: row.text for row in rows} for rows in stage_rows[:-1]
    )
    assert (
        non_toxic.items() < raw.items()
        and {None, 9001, 9002, 9003, 9004} <= non_toxic.keys()
    )
    expected = deduplicate_lines_brute_force(
        {doc_id: text for doc_id, text in non_toxic.items() if doc_id is not None}
    )
    assert line_deduped == {
        doc_id: text
        for doc_id, text in expected.items()
        if text or not non_toxic[doc_id]
    } | {None: "no id"}
    assert all(
        row.n_chars in (None, len(row.text or "")) and row.topic == row.lang
        for row in stage_rows[4]
    )
    assert len(stage_rows[3]) == len(
        doc_deduped
    ) and line_deduped.keys() - doc_deduped.keys() == {9002}
    assert sampled.items() < doc_deduped.items()
    decoded = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.tokens, "<u4").tolist())
        for row in stage_rows[-1]
    }
    assert decoded == {doc_id: text or "" for doc_id, text in sampled.items()}


def test_every_stage_handles_empty_table(spark, tiny_data):
    empty_df = spark.createDataFrame([], SCHEMAS["documents"])
    assert [
        stage(spark, empty_df, tiny_data).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
