import math
import random
from collections import defaultdict
from contextlib import closing
from fractions import Fraction

import pytest
from pyspark.sql.functions import udf

from spotwatt.llm import line_dedup
from spotwatt.llm.line_dedup import drop_repeated_lines
from spotwatt.llm.staging import store
from tests.llm.corpora import (
    DOC_SCHEMA,
    sort_rows,
    generate_words,
    generate_text,
    deduplicate_lines_brute_force,
)

RARITY_BITS = 10


def generate_near_duplicate_texts(seed):
    """Generate texts by repeatedly mutating lines of varied length, so many pairs are at or near the Jaccard threshold."""
    rng = random.Random(seed)
    vocabulary = generate_words(rng, 1500)
    sizes = [1, 2, 4, 5, 6, 9, 10, 20, 45, 75, 90, 200, 900] * 2
    lines = [generate_text(rng, vocabulary, size).split() for size in sizes]
    for _ in range(500):
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, 1 + len(words) // 4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        lines.append(words)
    rng.shuffle(lines)
    return {
        doc_id: "\n".join(" ".join(words) for words in lines[doc_id::100])
        for doc_id in range(100)
    }


def run_line_dedup(spark, texts, threshold):
    rows = drop_repeated_lines(
        spark.createDataFrame(list(texts.items()), DOC_SCHEMA), threshold, RARITY_BITS
    ).collect()
    return {row.doc_id: row.text for row in rows}


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_brute_force(spark, threshold):
    texts = generate_near_duplicate_texts(4)
    assert run_line_dedup(spark, texts, threshold) == deduplicate_lines_brute_force(
        texts, Fraction(str(threshold))
    )


def test_matches_brute_force_with_skewed_tokens_and_many_near_duplicates(
    spark, as_if_large
):
    texts = generate_near_duplicate_texts(5) | {
        200 + i: f"a b c d e f g h i own{i}\nsame line\nx y{i}" for i in range(150)
    }
    assert run_line_dedup(spark, texts, 0.8) == deduplicate_lines_brute_force(texts)


def test_edge_case_rows(spark):
    long_line = " ".join(map(str, range(30_000)))
    rows = [
        (None, "a b c d\nlast", 0, 0),
        (1, "a b c d\n\n \t\nD\tc  B a\r\na b c d e\na b c", 1, 1),
        (2, None, 2, None),
        (3, "", 3, 3),
        *[(4, "twice\na b c", 4, 4)] * 2,
        (5, f"{long_line}\n{long_line} more", 5, 5),
    ]
    docs = spark.createDataFrame(rows, f"{DOC_SCHEMA}, lines INT, TEXT_HASH INT")
    assert sort_rows(
        drop_repeated_lines(docs, rarity_bits=RARITY_BITS).collect()
    ) == sort_rows(
        [
            (None, "last", 0, 0, 2, 1),
            (1, "a b c d\n\n \t\na b c", 1, 1, 6, 2),
            (2, None, 2, None, 0, 0),
            (3, "", 3, 3, 1, 0),
            *[(4, "twice", 4, 4, 2, 1)] * 2,
            (5, long_line, 5, 5, 2, 1),
        ]
    )


def test_frequency_table_is_not_materialized_per_row(spark):
    df = spark.createDataFrame([("a b", "a b")], "text STRING, line STRING")
    keyed_df = line_dedup._TokenOrder(df, RARITY_BITS).with_keys(df)
    plan = keyed_df._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan and " AS levels" not in plan


def test_tokenization_ignores_extra_whitespace(spark):
    lines = ["a b", " A b ", "a   b", "\ta\v\fb\r", "", " ", " \t ", "\x01", "\x00 É"]
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    tokens = dict(df.select("line", line_dedup._tokens(df.line)).collect())
    assert tokens == {line: line.lower().split() or None for line in lines}


def test_wide_signature_reduces_to_narrow_signature(spark):
    lines = [(size, " ".join(map(str, range(size)))) for size in (1, 2, 3, 63, 64, 700)]
    df = spark.createDataFrame(lines, "place INT, line STRING")
    keyed_df = line_dedup._TokenOrder(df.toDF("place", "text"), RARITY_BITS).with_keys(
        df
    )
    wide_df, narrow_df = (
        line_dedup._summarize_token_sets(keyed_df, Fraction(4, 5), wide_from)
        for wide_from in (0, 1000)
    )
    assert dict(wide_df.select("size", "bits").collect()) == dict(
        narrow_df.select("size", "bits").collect()
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(4, 5), Fraction(1)])
def test_entries_that_pass_the_position_filter_share_a_band(spark, threshold):
    entries = [
        (size, remaining)
        for size in range(1, 50)
        for remaining in range(1, size + 1)
        if remaining >= threshold * size
    ]
    df = spark.createDataFrame(
        [(0, *entry) for entry in entries], "token BIGINT, size BIGINT, left BIGINT"
    )
    bands = defaultdict(set)
    for row in line_dedup._assign_size_bands(df, threshold).collect():
        bands[row.size, row.left].add(row.slot)
    min_overlap = [
        math.ceil(total_size * threshold / (1 + threshold)) for total_size in range(100)
    ]
    candidate_pairs = [
        (a, b)
        for a in entries
        for b in entries
        if min(a[1], b[1]) >= min_overlap[a[0] + b[0]]
    ]
    assert candidate_pairs and all(bands[a] & bands[b] for a, b in candidate_pairs)


def test_empty_table_and_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], DOC_SCHEMA)
    assert drop_repeated_lines(empty_df, rarity_bits=RARITY_BITS).count() == 0
    with pytest.raises(ValueError, match="min_jaccard"):
        drop_repeated_lines(empty_df, 0)


def test_signatures_and_interpreted_lambdas_use_separate_plan_nodes(spark, capsys):
    keyed_df = spark.createDataFrame(
        [(1, "a", [0, 64, 65, 128, 255, 511])],
        "place INT, line STRING, keys ARRAY<BIGINT>",
    )
    summary_df = line_dedup._summarize_token_sets(keyed_df, Fraction(4, 5), wide_from=0)
    summary_df.explain()
    plan_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "array_position" in node
    ]
    assert plan_nodes and not any("lambda" in node for node in plan_nodes)
    assert tuple(summary_df.select("bits", "bits_1", "bits_2", "bits_3").first()) == (
        3,
        3,
        1,
        0,
    )


def test_unmatched_lines_are_tokenized_once_and_cache_is_released(spark, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)
    cached_before = set(spark._jsc.getPersistentRDDs())

    def tokenize_and_count_calls(line):
        n_calls.add(1)
        return line.split()

    monkeypatch.setattr(
        line_dedup, "_tokens", udf(tokenize_and_count_calls, "ARRAY<STRING>")
    )
    texts = {i: f"a{i} b{i}\nc{i}" for i in range(10)}
    assert run_line_dedup(spark, texts, 0.8) == texts
    assert n_calls.value == 20
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before


def test_earliest_line_pairing_covers_long_near_duplicates_with_unique_rare_tokens(
    spark,
):
    common_prefix = " ".join(f"w{i}" for i in range(100))
    lines = [
        (i, " ".join([common_prefix, *[f"own{i}x{j}" for j in range(1 + i % 7)]]))
        for i in range(60)
    ]
    df = spark.createDataFrame(lines, "place INT, line STRING")
    with closing(line_dedup._TokenOrder(df.toDF("place", "text"), 16)) as token_order:
        candidates = line_dedup._summarize_token_sets(
            token_order.with_keys(df), Fraction(4, 5), wide_from=0
        )
    pairs = line_dedup._pair_with_earliest_lines(
        store(candidates, "suspects"), Fraction(4, 5)
    )
    assert sorted(row.place for row in pairs.collect()) == list(range(1, 60))
