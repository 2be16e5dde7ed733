import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spotwatt.llm.bpe import Vocabulary, decode, encode, build_word_table
from spotwatt.llm.words import split_words
from tests.llm.corpora import DOC_SCHEMA, sort_rows

# Word-splitting edge cases, concatenated at random to build test inputs.
FRAGMENTS = [*"abÉ.,!?:;' \n\t\r1²\x00\x1c\u0085 ́᠎​ 　\U00031350🙂"]
FRAGMENTS += ["  ", "\n\n", "'s", "'ll", "word", "日本", "<|endoftext|>", "<|endoftext"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.mark.parametrize("frequent_words", [0, 60, 100_000])
def test_encode_matches_reference_tokenizer(
    spark, vocabulary, tokenizer, frequent_words
):
    rng = random.Random(10)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    rows = [*enumerate([*texts, None, "", "so it goes, " * 80_000, "x" * 20_000])]
    rows += [rows[5], rows[5], (5, "same id"), (None, "no id"), (None, "none either")]
    docs = spark.createDataFrame(
        [(*row, "clash") for row in rows], f"{DOC_SCHEMA}, word STRING"
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    actual = encode(docs, vocabulary, frequent_words).collect()
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert all(
        row.tokens == struct.pack(f"<{len(row.ids)}I", *row.ids) for row in actual
    )


def test_decode_matches_reference_tokenizer(spark, vocabulary, tokenizer):
    rng = random.Random(11)
    id_lists = [[rng.randrange(300) for _ in range(8)] for _ in range(500)] + [
        list(range(50_257)),
        [],
        [70_000, 64],
    ]
    rows = [(i, ids, "clash") for i, ids in enumerate([*id_lists, None, [None, 65]])]
    decoded = decode(
        spark.createDataFrame(rows, "`row.no` INT, ids ARRAY<INT>, text STRING"),
        vocabulary,
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "b"]
    assert decoded.columns == ["row.no", "text"]
    assert sorted(decoded.collect()) == list(enumerate(expected))


def test_word_table_counts_each_distinct_word(spark, vocabulary):
    words = build_word_table(
        spark.createDataFrame([(1, "to be, or not to be")], DOC_SCHEMA), vocabulary
    )
    assert dict(words.select("word", "count").collect()) == {
        "to": 1,
        " be": 2,
        ",": 1,
        " or": 1,
        " not": 1,
        " to": 1,
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(tokenizer_file("word_bpe_49k.json"))


def test_empty_table(spark, vocabulary):
    assert (
        decode(
            encode(spark.createDataFrame([], DOC_SCHEMA), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_split_words_respects_pre_tokenizer_boundaries(tokenizer):
    texts = [
        f"{char}, {char}  {char}\n"
        for char in map(chr, [*range(0xD800), *range(0xE000, 0x10100)])
    ]
    word_lists = split_words(pa.array(["cut off", "", *texts])[1:]).to_pylist()

    def pre_tokenize(text):
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    assert word_lists[0] == [] and word_lists[1 + ord("я")] == [
        "я",
        ",",
        " я",
        "  я",
        "\n",
    ]
    for text, words in zip(texts, word_lists[1:], strict=True):
        assert [
            piece for word in words for piece in pre_tokenize(word)
        ] == pre_tokenize(text)
