"""Byte-level BPE encoding and decoding using lookup tables.

Texts are split into words, each distinct word in the corpus is encoded once, and the token ids are joined back by
position. The most frequent words go into a size-limited broadcast table, so hot keys are never shuffled; all other
words use a shuffle join. Decoding looks up the bytes of each token id in the vocabulary.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_set,
    count,
    floor,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from spotwatt.llm.batches import limit_arrow_batch_size
from spotwatt.llm.staging import join_null_safe, store, write_table
from spotwatt.llm.words import split_words
from spotwatt.sources.storage import (
    new_scratch_path,
    create_small_dataframe,
    temporary_scratch,
)

# Together with the per-word byte limit, this caps the broadcast table at about 100 MB.
FREQUENT_WORDS = 500_000
_FREQUENT_WORD_BYTES = 32
# Number of batches whose word counts a task pre-aggregates before returning them to Spark.
_BATCHES_PER_COUNT = 6

_WORD_BOUNDARY_PATTERN = r"[\s.,;:!?]"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer's ``tokenizers`` JSON definition, plus an id greater than all of its token ids."""

    definition: str
    unused_id: int

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Load a local tokenizer file. Raise ``ValueError`` if its token ids could depend on more than one word."""
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        splits_by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_cross_word_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(_WORD_BOUNDARY_PATTERN, token["content"])
            for token in spec["added_tokens"]
        )
        if (
            not splits_by_word
            or has_cross_word_tokens
            or spec["normalizer"]
            or spec["model"].get("dropout")
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that encodes each word on its own"
            )
        return Vocabulary(
            definition, 1 + max(Tokenizer.from_str(definition).get_vocab().values())
        )

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame mapping each token ``id`` to its bytes, ``piece``."""
        # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
        ]
        non_printable = [byte for byte in range(256) if byte not in printable]
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        records = [
            {
                "id": token_id,
                "piece": (
                    bytes(map(char_to_byte.get, token))
                    if set(token) <= char_to_byte.keys()
                    else token.encode()
                ),
            }
            for token, token_id in Tokenizer.from_str(self.definition)
            .get_vocab()
            .items()
        ]
        return create_small_dataframe(spark, records, "id INT, piece BINARY")


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column with its ``count`` and token ``ids``."""
    definition = vocabulary.definition

    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for words in batches:
            encodings = tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

    limit_arrow_batch_size(docs.sparkSession)
    counts = (
        docs.select("text")
        .dropna()
        .mapInArrow(_count_words, "word STRING, count BIGINT")
    )
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    return counts.withColumn("ids", arrow_udf(encode_words, "array<int>")("word"))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and token ``ids`` for every row, including null ids and duplicates.

    ``tokens`` holds the same ids as little-endian unsigned 32-bit integers, ready for a training loader. No tokens are
    added, truncated or padded; a special token's literal text encodes to that token. Null or empty text yields no ids.
    ``max_frequent_words`` limits the size of the broadcast table and does not affect the result.
    """
    spark = docs.sparkSession
    join_keys = ["doc_id", "text_hash"]
    limit_arrow_batch_size(spark)
    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        coalesce("text", lit("")).alias("text"),
    )
    rare_path = new_scratch_path(spark, "rare-words")
    with temporary_scratch(spark):
        words = store(build_word_table(texts, vocabulary), "words")
        is_frequent = _is_frequent(words, max_frequent_words)
        frequent_words = _FrequentWords(
            spark,
            words.where(is_frequent).select("word", "ids").toArrow(),
            vocabulary.unused_id,
        )
        # Force a sort-merge join: words compress so well that Spark would broadcast a table too large for memory.
        rare_words = frequent_words.lacking(texts).join(
            words.where(~is_frequent).hint("merge"), "word"
        )
        # The join spreads a text's words across partitions, so partial aggregation would only add a sort.
        rare_words = rare_words.select(*join_keys, "position", "ids").repartition(
            *join_keys
        )
        # collect_set deduplicates the words of duplicate rows. Each set is bounded by the size of one text.
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_by_text = write_table(
            rare_words.groupBy(*join_keys).agg(ordered_ids.alias("rare_ids")), rare_path
        )
    partially_encoded = texts.select(
        *join_keys, frequent_words.ids_with_gaps("text").alias("with_gaps")
    )
    joined = join_null_safe(partially_encoded, rare_by_text.hint("merge"), join_keys)
    encoded = _make_gap_filler(vocabulary.unused_id)("with_gaps", "rare_ids").alias(
        "encoded"
    )
    return joined.select("doc_id", encoded).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. The vocabulary is broadcast and applied
    directly to each row's id array, so no explode, shuffle or unique key is needed.
    """
    spark = encoded.sparkSession
    unknown_id = vocabulary.unused_id
    limit_arrow_batch_size(spark)
    pieces = vocabulary.pieces(spark).toArrow()
    pieces_by_id = pieces["piece"].take(
        pc.index_in(
            np.arange(unknown_id + 1, dtype=np.int32), pieces["id"].combine_chunks()
        )
    )
    broadcast_pieces = spark.sparkContext.broadcast(
        pieces_by_id.fill_null(b"").combine_chunks()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = broadcast_pieces.value.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, np.int32(unknown_id))
        )
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        raw_texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes),
            pa.scalar(b"", token_bytes.type),
        ).to_pylist()
        pa.default_memory_pool().release_unused()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    return (
        encoded.drop("text")
        .withColumn("text", arrow_udf(decode_batch, "string")("ids"))
        .drop("ids")
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, to avoid returning one row per occurrence to Spark."""
    batch_counts = (
        pc.value_counts(split_words(batch["text"]).values) for batch in batches
    )
    while chunks := list(islice(batch_counts, _BATCHES_PER_COUNT)):
        by_word = pa.Table.from_struct_array(pa.chunked_array(chunks)).group_by(
            "values", use_threads=False
        )
        totals = by_word.aggregate([("counts", "sum")])
        yield from pa.table(
            {"word": totals["values"], "count": totals["counts_sum"]}
        ).to_batches()
        pa.default_memory_pool().release_unused()


def _is_frequent(words: DataFrame, max_words: int) -> Column:
    """Return a predicate that selects up to ``max_words`` of the most frequent short words."""
    is_short = octet_length("word") <= _FREQUENT_WORD_BYTES
    count_bucket = floor(log2("count") * 8)
    predicate, n_words = lit(False), 0
    for threshold, bucket_size in sorted(
        words.where(is_short).groupBy(count_bucket).agg(count("*")).collect(),
        reverse=True,
    ):
        n_words += bucket_size
        if n_words <= max_words:
            predicate = is_short & (count_bucket >= threshold)
    return predicate


class _FrequentWords:
    """Broadcast lookup table from frequent words to token ids. Other words map to the placeholder ``gap_id``."""

    def __init__(
        self, spark: SparkSession, frequent_words: pa.Table, gap_id: int
    ) -> None:
        ids_with_gap = pa.concat_arrays(
            [
                *frequent_words["ids"].chunks,
                pa.array([[gap_id]], frequent_words["ids"].type),
            ]
        )
        downcast_ids = ids_with_gap.cast(
            pa.list_(pa.from_numpy_dtype(np.min_scalar_type(gap_id)))
        )
        self._table = spark.sparkContext.broadcast(
            (frequent_words["word"].combine_chunks().cast(pa.string()), downcast_ids)
        )

    def lacking(self, texts: DataFrame) -> DataFrame:
        """Explode ``text`` into the ``position`` and ``word`` of each word missing from the lookup table."""
        passthrough_fields = texts.drop("text").schema.fields
        schema = (
            StructType([*passthrough_fields])
            .add("position", "integer")
            .add("word", "string")
        )
        arrow_schema = to_arrow_schema(schema)

        def find_rare_words(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, lookup_indices = self._look_up(batch["text"])
                rare_indices = np.flatnonzero(lookup_indices.is_null().to_numpy(False))
                offsets = words.offsets.to_numpy()
                row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
                passthrough_columns = [
                    batch[field.name].take(row_indices) for field in passthrough_fields
                ]
                positions = pa.array(rare_indices - offsets[row_indices], pa.int32())
                yield pa.record_batch(
                    [*passthrough_columns, positions, words.values.take(rare_indices)],
                    schema=arrow_schema,
                )

        return texts.mapInArrow(find_rare_words, schema)

    def ids_with_gaps(self, text_col: str) -> Column:
        """Encode the frequent words of each text, leaving a placeholder for each rare word.

        The ids are compressed here because they are about to be shuffled, and Spark's codec barely shrinks them.
        """

        def encode_frequent_words(texts: pa.Array) -> pa.Array:
            (words, lookup_indices), (_, ids) = self._look_up(texts), self._table.value
            id_lists = ids.take(lookup_indices.fill_null(len(ids) - 1))
            compress = zstandard.ZstdCompressor(level=1).compress
            flat_ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
            return pa.array(
                [
                    compress(flat_ids[start:end].tobytes())
                    for start, end in pairwise(offsets)
                ],
                pa.binary(),
            )

        return arrow_udf(encode_frequent_words, "binary")(text_col)

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Return the words of each text and each word's index in the lookup table (null if missing)."""
        words = split_words(texts)
        lookup_indices = pc.index_in(words.values, self._table.value[0])
        # Workers are reused across tasks and would otherwise retain the memory of index_in's hash table.
        pa.default_memory_pool().release_unused()
        return words, lookup_indices


def _make_gap_filler(gap_id: int) -> Callable[[str, str], Column]:
    """Return a UDF that replaces a text's ``gap_id`` placeholders with the token ids of its rare words, in order."""

    def fill_gaps(with_gaps: pa.Array, rare_ids: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        decompress = zstandard.ZstdDecompressor().decompress
        encoded_rows = []
        for compressed_ids, row_rare_ids in zip(with_gaps, rare_ids):
            ids = np.frombuffer(
                decompress(compressed_ids.as_buffer()), np.min_scalar_type(gap_id)
            ).astype("<i4")
            if row_rare_ids.is_valid:
                repeat_counts = np.ones(len(ids), np.intp)
                repeat_counts[ids == gap_id] = np.diff(
                    row_rare_ids.values.offsets.to_numpy()
                )
                ids = np.repeat(ids, repeat_counts)
                ids[ids == gap_id] = row_rare_ids.values.flatten().to_numpy()
            encoded_rows.append(ids.tobytes())
        tokens = pa.array(encoded_rows, pa.binary())
        offsets = np.cumsum([0, *map(len, encoded_rows)], dtype=np.int32) // 4
        id_lists = pa.ListArray.from_arrays(
            offsets, np.frombuffer(tokens.buffers()[2] or b"", "<i4", offsets[-1])
        )
        return pa.StructArray.from_arrays([id_lists, tokens], ["ids", "tokens"])

    return arrow_udf(fill_gaps, "ids ARRAY<INT>, tokens BINARY")
