import random

import pytest

from spotwatt.llm import mixing
from spotwatt.llm.mixing import (
    lexical_topic,
    sample_mixture,
    rake_sampling_probabilities,
    word_count,
)

PROFILE_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic INT, n_tokens BIGINT"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1, "absent": 5},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": 0.0,
}


@pytest.fixture(scope="module")
def profiles(spark):
    """Build a corpus where language is correlated with source, so a single rescaling cannot meet both targets."""
    rng, rows = random.Random(8), []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 5 + ["books", "books", None, "unwanted"])
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.5) else "de"
        rows.append((doc_id, source, lang, rng.choice([0, 0, 1]), rng.randint(0, 200)))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_expected_and_sampled_tokens_match_target_marginals(profiles):
    mixture = sample_mixture(profiles, TARGETS, 0.4).toPandas()
    token_budget = 0.4 * mixture.n_tokens.sum()
    assert len(mixture) == 20_000 and mixture.probability.max() == 1
    source_shares = {"web": 0.5, "books": 0.25, "-": 0.25, "unwanted": 0}
    expected = {
        "source": source_shares,
        "lang": TARGETS["lang"],
        "topic": {0: 0.5, 1: 0.5},
    }
    for weight_col, tolerance in (("probability", 0.002), ("sampled", 0.02)):
        for dimension, shares in expected.items():
            actual = (mixture.n_tokens * mixture[weight_col]).groupby(
                mixture[dimension].fillna("-")
            ).sum() / token_budget
            assert actual.to_dict() == pytest.approx(shares, abs=tolerance)


def test_sample_is_independent_of_partitioning(profiles, request):
    def sample_doc_ids(docs):
        return {
            row.doc_id
            for row in sample_mixture(docs, {"source": 0.5, "n_tokens": 1.0}, 0.3)
            .where("sampled")
            .collect()
        }

    expected = sample_doc_ids(profiles)
    request.getfixturevalue("as_if_large")
    assert sample_doc_ids(profiles.repartition(5)) == expected


def test_distributed_raking_matches_single_task_raking(profiles, request, monkeypatch):
    def compute_probabilities():
        cells = rake_sampling_probabilities(
            profiles, {"source": TARGETS["source"], "n_tokens": 0.8}, 0.4, max_sweeps=2
        ).collect()
        return {(cell.source, cell.n_tokens): cell.probability for cell in cells}

    single_task_result = compute_probabilities()
    request.getfixturevalue("as_if_large")
    monkeypatch.delattr(mixing, "_totals_in_one_task")
    assert compute_probabilities() == pytest.approx(single_task_result, abs=2e-9)


def test_stratum_smaller_than_its_target_is_fully_sampled(spark, caplog):
    docs = spark.createDataFrame(
        [(1, "tiny", "en", 0, 1), (2, "huge", "en", 0, 999)], PROFILE_SCHEMA
    )
    cells = rake_sampling_probabilities(docs, {"source": 0.0}, 0.5)
    assert {row.source: row.probability for row in cells.collect()} == pytest.approx(
        {"tiny": 1, "huge": 250 / 999}
    )
    assert "a target for source is missed" in caplog.text


def test_edge_case_rows(spark):
    rows = [(None, None, None, None, None, "x", 1)] * 2
    rows += [(1, None, None, None, 10, "y", 2), (2, "a", "en", 1, -3, "z", 3)]
    docs = spark.createDataFrame(
        rows, f"{PROFILE_SCHEMA}, probability STRING, factor INT"
    )
    mixture = sample_mixture(docs, {"source": 1.0, "lang": 1.0}, 1.0).collect()
    expected = [(1, 1, True), (1, 1, True), (2, 1, True), (3, 0, False)]
    assert (
        sorted((row.factor, row.probability, row.sampled) for row in mixture)
        == expected
    )


def test_word_count_and_lexical_topic_edge_cases(spark):
    df = spark.createDataFrame(
        [(None,), ("",), (" a\tb\n",), ("b a " * 50_000,)], "text STRING"
    )
    counts, topics = zip(
        *df.select(word_count("text"), lexical_topic("text")).collect()
    )
    assert counts == (0, 0, 2, 100_000)
    assert topics[:2] == (None, None) and topics[2] == topics[3] is not None


def test_empty_table_and_invalid_keep_share(spark):
    empty_df = spark.createDataFrame([], PROFILE_SCHEMA)
    assert sample_mixture(empty_df, TARGETS, 0.5).count() == 0
    with pytest.raises(ValueError, match="keep_share"):
        sample_mixture(empty_df, TARGETS, 1.5)
