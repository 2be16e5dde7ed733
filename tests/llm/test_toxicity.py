import random
import re

import pyarrow as pa
import pytest
import xxhash

from spotwatt.llm import toxicity
from spotwatt.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import DOC_SCHEMA, generate_words, generate_text

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
# These insults are made up for the test.
INSULTS = ["zyxwit", "qoph", "jjvazz", "wüxqy"]
RNG = random.Random(2)
VOCABULARY = generate_words(RNG, 800)


def generate_toxic_text(n_words):
    return f"{generate_text(RNG, VOCABULARY, n_words)} {RNG.choice(INSULTS)}, {generate_text(RNG, VOCABULARY, 7)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (
            i,
            (
                generate_toxic_text(40)
                if i % 8 == 0
                else generate_text(RNG, VOCABULARY, 50)
            ),
        )
        for i in range(480)
    ]
    labels = [(i, int(i % 8 == 0)) for i in range(480)]
    # The benign words in a heavily duplicated toxic text must not be learned as toxic.
    docs += [(1000 + i, f"harmless bystander {INSULTS[0]} {i}") for i in range(10)]
    labels += [(1000 + i, 1) for i in range(10)]
    docs += [(None, "no id"), (2000, None), (2001, ""), (2002, "unlabelled"), docs[1]]
    labels += [(None, 1), (2000, 0), (2001, 0), (2002, None), (0, 0)]
    return train_toxicity(
        spark.createDataFrame(docs, DOC_SCHEMA),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    toxic = [generate_toxic_text(n_words) for n_words in [*range(40), 60_000]] + [
        INSULTS[1].upper() + "!"
    ]
    benign = [
        generate_text(RNG, VOCABULARY, n_words) for n_words in [*range(40), 60_000]
    ] + ["harmless bystander"]
    rows = [(1, text) for text in toxic] + [
        (0, text) for text in [*benign, None, " \n"]
    ]
    for row in score_toxicity(
        spark.createDataFrame(rows, "truth INT, text STRING"), model
    ).collect():
        assert row.predicted == row.truth == int(row.score >= 0.5)
        assert 0 < row.score < 1


def test_calibrated_probabilities_are_strictly_increasing(model):
    assert list(model.probabilities) == sorted(set(model.probabilities))
    assert len(model.probabilities) == len(model.thresholds) + 1
    assert model.probabilities[0] < 0.05 and model.probabilities[-1] > 0.9


def test_drop_toxic_preserves_duplicates_and_conflicting_columns(spark, model):
    rows = [(1, "fine", 0.9, "r")] * 2 + [
        (None, None, None, None),
        (2, generate_toxic_text(3), 0.1, "r"),
    ]
    docs_df = spark.createDataFrame(rows, f"{DOC_SCHEMA}, score DOUBLE, row STRING")
    assert [tuple(row) for row in drop_toxic(docs_df, model).collect()] == rows[:3]
    assert score_toxicity(docs_df, model).columns.count("score") == 1


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    empty_df = spark.createDataFrame([], DOC_SCHEMA)
    model = train_toxicity(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert (
        score_toxicity(
            spark.createDataFrame([(1, generate_toxic_text(5))], DOC_SCHEMA), model
        )
        .first()
        .predicted
        == 0
    )
    assert score_toxicity(empty_df, model).count() == 0


def test_batch_encoding_matches_per_word_hashing_for_unicode_text():
    chars = list(map(chr, [*range(0xD800), *range(0xE000, 0x20100)]))
    texts = [
        "x".join(chars[start : start + 7]) for start in range(0, len(chars), 7)
    ] + [None, "", " ?", "İß_1 ǅ"]
    for text, encoded in zip(
        texts, toxicity._encode_terms(pa.array(texts)), strict=True
    ):
        words = [
            word
            for token in (text or "").split()
            for word in re.findall(r"\w+", token.casefold())
        ]
        terms = [term for word in words for term in (word[:5] + "-", word)]
        assert encoded == b"".join(xxhash.xxh64_digest(term.encode()) for term in terms)
    for texts_without_words in ([], [None], ["", "…"]):
        assert list(
            toxicity._encode_terms(pa.array(texts_without_words, pa.string()))
        ) == [b""] * len(texts_without_words)


def test_word_is_hashed_once_regardless_of_case_and_punctuation(monkeypatch):
    hashed_terms = []
    original_digest = xxhash.xxh64_digest
    monkeypatch.setattr(
        xxhash,
        "xxh64_digest",
        lambda term: hashed_terms.append(term) or original_digest(term),
    )
    [terms] = toxicity._distinct_terms(
        [pa.array(["Window window, WINDOW!", "(window)", None])]
    )
    assert sorted(hashed_terms) == [b"windo-", b"window"]
    assert terms.value_lengths().to_pylist() == [2, 2, 0]
