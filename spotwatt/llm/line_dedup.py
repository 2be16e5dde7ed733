"""Remove near-duplicate lines with an exact set-similarity join, using only the DataFrame API.

Candidates are generated by prefix filtering (Xiao et al., 2008): with tokens sorted by ascending frequency, any two
sets that meet the threshold share a token within a short prefix of each. Only prefixes are joined, and candidate
pairs are pruned by three filters that produce no false negatives:

* length: the set sizes can't differ by more than the threshold allows;
* position: enough tokens must remain after the first shared token;
* bitmap: each differing token flips at most one bit of a line's signature (Sandes et al., 2020).

One earlier match is enough to remove a line, so near-duplicate clusters are never expanded into all their pairs.
"""

import math
from contextlib import closing
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_size,
    array_union,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log2,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from spotwatt.functions.columns import any_of
from spotwatt.llm.staging import (
    broadcast_if_small,
    join_null_safe,
    session_settings,
    store,
    materialize_result,
    unique_column_name,
)
from spotwatt.operators.lookup import replicate_per_salt, find_hot_keys, with_salt
from spotwatt.settings import TASK_ROWS

MIN_JACCARD = 0.8
RARITY_BITS = 21

# A token key packs the frequency level above 56 hash bits, so sorting by key puts the rarest tokens first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2
# Narrower size bands compare fewer pairs, but replicate more entries into a second band.
_BAND_RATIO = 1.6
# Sorting takes one pass per byte of the slot join key. Collisions only add comparisons.
_SLOT_BITS = 40
# A 64-bit signature saturates at this many tokens, so such lines get three more 64-bit words.
_WIDE_SIGNATURE_MIN_SIZE = 64
_WIDE_SIGNATURE_COLUMNS = ("bits_1", "bits_2", "bits_3")
# A key's low byte is its bit index in the wide signature, which is split into four 64-bit words.
_SIGNATURE_WORD_OFFSETS = [64, 128, 192]
# Together these columns form a 128-bit identifier for a token set.
_SET_KEY_COLUMNS = ["set_hash", "bits"]
_SUMMARY_COLUMNS = [*_SET_KEY_COLUMNS, *_WIDE_SIGNATURE_COLUMNS, "size"]
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
# Parquet dictionary encoding is expensive and has no benefit for hashes.
_PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}
# Token cardinality per task far exceeds the default capacity of Spark's fast aggregation hash map.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"
}


def drop_repeated_lines(
    docs: DataFrame, min_jaccard: float = MIN_JACCARD, rarity_bits: int = RARITY_BITS
) -> DataFrame:
    """Remove near-duplicates of earlier lines from each ``text``, and add ``n_lines`` and ``n_removed``.

    Texts are split on line feeds, and lines are lowercased and tokenized on ASCII whitespace. Two lines match if the
    Jaccard similarity of their token sets is at least ``min_jaccard``. Lines are ordered by ``doc_id`` (nulls last),
    then by position; an earlier line counts as a match even if it is also removed. Ties on ``doc_id`` are broken by
    text hash. Rows with the same ``doc_id`` and hash are treated as one document and get the same result.

    All rows and other columns are preserved. Blank lines are kept, and a null text stays null with zero lines.
    Each task receives a token frequency table of ``2 ** rarity_bits`` bytes; its size only affects performance.
    """
    threshold = Fraction(str(min_jaccard)).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    text_hash_col, line_nos_col, lines_col = (
        unique_column_name(docs.columns, name)
        for name in ("text_hash", "line_nos", "lines")
    )

    def find_lines_to_remove() -> DataFrame:
        texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        locations = _find_duplicate_lines(texts, threshold, rarity_bits).select(
            "place.*"
        )
        return (
            locations.groupBy(*_TEXT_KEY_COLUMNS)
            .agg(collect_set("line_no"))
            .toDF("doc_id", text_hash_col, line_nos_col)
        )

    lines_to_remove = broadcast_if_small(
        materialize_result(docs.sparkSession, "removed-lines", find_lines_to_remove)
    )
    joined = join_null_safe(
        docs.withColumn(text_hash_col, xxhash64("text")),
        lines_to_remove,
        ["doc_id", text_hash_col],
    )
    retained_line_nos = array_except(
        sequence(lit(0), F.size(lines_col) - 1), line_nos_col
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": when(isnull(line_nos_col), col("text")).otherwise(deduplicated_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "n_removed": coalesce(array_size(line_nos_col), lit(0)),
    }
    return (
        joined.withColumn(lines_col, split("text", "\n"))
        .withColumns(output_columns)
        .drop(text_hash_col, line_nos_col, lines_col)
    )


class _TokenOrder:
    """Global token ordering by ascending frequency, stored as a one-byte log-scaled count per hash bucket.

    Tokenization is the most expensive step, so token hashes are persisted to disk until ``close`` is called.
    """

    def __init__(self, texts: DataFrame, n_bits: int) -> None:
        self.n_bits = n_bits
        passthrough_cols = texts.drop("text").columns
        lines = texts.select(
            *passthrough_cols, posexplode(split("text", "\n")).alias("line_no", "text")
        )
        self._lines = lines.select(
            *passthrough_cols, "line_no", _token_hashes(col("text")).alias("hashes")
        )
        self._lines.persist(StorageLevel.DISK_ONLY)

    def keyed_lines(self) -> DataFrame:
        """Return one row per line with its ``line_no``, token ``keys`` and the non-text input columns."""
        return self._with_keys_of(self._lines, col("hashes")).drop("hashes")

    def with_keys(self, lines: DataFrame) -> DataFrame:
        """Add the distinct token ``keys`` of each ``line``, rarest first, or null for a blank line."""
        return self._with_keys_of(lines, _token_hashes(col("line")))

    def close(self) -> None:
        """Unpersist the token hashes. The ordering remains usable."""
        self._lines.unpersist(blocking=True)

    @cached_property
    def _levels(self) -> DataFrame:
        spark = self._lines.sparkSession
        one_per_bucket = spark.range(2**self.n_bits).select(
            array(shiftleft("id", 64 - self.n_bits))
        )
        # A union breaks whole-stage codegen, so apply it before exploding to one row per token.
        hashes = (
            self._lines.select("hashes")
            .union(one_per_bucket)
            .select(explode("hashes").alias("hash"))
        )
        buckets = hashes.select(self._bucket(col("hash")).alias("id"))
        level = floor(log2(count("*")) * _LEVELS_PER_DOUBLING)
        packed = buckets.groupBy("id").agg((col("id") * 128 + level).alias("packed"))
        levels_by_bucket = transform(
            sort_array(collect_list("packed")), lambda value: (value % 128).cast("byte")
        )
        with session_settings(spark, _HIGH_CARDINALITY_AGG_CONF):
            return store(packed.agg(levels_by_bucket.alias("levels")), "rarity")

    def _with_keys_of(self, lines: DataFrame, hashes: Column) -> DataFrame:
        def build_sort_key(token_hash: Column) -> Column:
            # Make the keys non-nullable so Spark sorts them as primitives.
            level = coalesce(
                col("levels")[self._bucket(token_hash)].cast("long"),
                lit(0).cast("long"),
            )
            return shiftleft(level, _HASH_BITS).bitwiseOR(
                shiftrightunsigned(token_hash, 64 - _HASH_BITS)
            )

        keys = sort_array(transform(hashes, build_sort_key)).alias("keys")
        # Reference the table only once so the optimizer inlines the subquery instead of copying it into every row.
        return lines.withColumn("levels", self._levels.scalar()).select(
            *lines.columns, keys
        )

    def _bucket(self, token_hash: Column) -> Column:
        return shiftrightunsigned(token_hash, 64 - self.n_bits)


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, rarity_bits: int
) -> DataFrame:
    """Return the location (``place``) of every line that matches an earlier line."""
    location = struct(
        isnull("doc_id").alias("unnamed"), *_TEXT_KEY_COLUMNS, "line_no"
    ).alias("place")
    with closing(_TokenOrder(texts, rarity_bits)) as token_order:
        lines = store(
            _summarize_token_sets(
                token_order.keyed_lines().select(location, "keys"),
                threshold,
                _WIDE_SIGNATURE_MIN_SIZE,
            ),
            "lines",
            _PLAIN_ENCODING_OPTIONS,
        )

    def find_first_occurrences(token_sets: DataFrame) -> DataFrame:
        occurrences = lines.join(
            broadcast_if_small(store(token_sets.select(*_SET_KEY_COLUMNS), "sets")),
            _SET_KEY_COLUMNS,
        )
        return occurrences.groupBy(*_SET_KEY_COLUMNS).agg(F.min("place").alias("first"))

    # Deduplicate identical token sets before the similarity join; only the first occurrence of each can be kept.
    duplicate_sets = find_first_occurrences(
        lines.groupBy(*_SET_KEY_COLUMNS).count().where(col("count") > 1)
    )
    duplicate_sets = broadcast_if_small(store(duplicate_sets, "repeated"))
    exact_duplicates = (
        lines.join(duplicate_sets, _SET_KEY_COLUMNS)
        .where(col("place") != col("first"))
        .select("place")
    )

    # Re-read the text and compute wide signatures only for the few lines that have a candidate match.
    candidates = find_first_occurrences(
        _find_sets_with_candidates(lines, duplicate_sets, threshold)
    )
    candidates = _lookup_lines(texts, candidates.select("first").toDF("place"))
    candidates = store(
        _summarize_token_sets(
            token_order.with_keys(candidates), threshold, wide_from=0
        ),
        "suspects",
        _PLAIN_ENCODING_OPTIONS,
    )
    leader_matches = store(
        _verify_candidate_pairs(
            _pair_with_earliest_lines(candidates, threshold), candidates, threshold
        ),
        "matched",
    )
    unmatched = candidates.join(
        broadcast_if_small(leader_matches), "place", "left_anti"
    )
    remaining_matches = _verify_candidate_pairs(
        _pair_with_all_candidates(unmatched, candidates, threshold),
        candidates,
        threshold,
    )
    return exact_duplicates.union(leader_matches).union(remaining_matches)


def _tokens(line: Column) -> Column:
    """Split a line into lowercase tokens, or return null for a blank line."""
    # Splitting on one character is several times faster than on a regex class, and most lines only have single spaces.
    needs_normalization = any_of(
        line.contains(whitespace) for whitespace in ("  ", *"\t\v\f\r")
    )
    normalized = when(needs_normalization, regexp_replace(line, r"\s+", " ")).otherwise(
        line
    )
    has_tokens = (F.ascii(line) > ord(" ")) | line.rlike(r"\S")
    return when(has_tokens, split(lower(trim(normalized)), " "))


def _token_hashes(line: Column) -> Column:
    """Return the distinct token hashes of a line, or null for a blank line."""
    # Higher-order functions and their inputs run interpreted, so deduplicate afterwards, where codegen applies.
    return array_distinct(transform(_tokens(line), lambda token: xxhash64(token)))


def _summarize_token_sets(
    lines: DataFrame, threshold: Fraction, wide_from: int
) -> DataFrame:
    """Replace ``keys`` with the token set's hash, signature, size and ``prefix``, dropping lines without keys."""

    def get_bit_index(key: Column) -> Column:
        return key.bitwiseAND(255).cast("int")

    def flip_bit(bits: Column, index: Column) -> Column:
        # Only the low six bits of the shift distance are used, so the index wraps modulo 64.
        return bits.bitwiseXOR(call_function("shiftleft", zero + 1, index))

    zero = lit(0).cast("long")
    size = array_size("keys")
    # Sort the bit indices with the word offsets as delimiters, giving four slices so each index is visited only once.
    sorted_indices = sort_array(
        concat(transform("keys", get_bit_index), lit(_SIGNATURE_WORD_OFFSETS))
    )
    boundaries = [
        lit(0),
        *[array_position("in_order", offset) for offset in _SIGNATURE_WORD_OFFSETS],
        F.size("in_order") + 1,
    ]
    word_slices = array(
        *[
            F.slice("in_order", start + 1, end - start - 1)
            for start, end in pairwise(boundaries)
        ]
    )
    wide_signature = {
        name: aggregate(col("quarters")[i], zero, flip_bit)
        for i, name in enumerate(("bits_0", *_WIDE_SIGNATURE_COLUMNS))
    }
    narrow_signature = aggregate(
        "keys", zero, lambda bits, key: flip_bit(bits, get_bit_index(key))
    )
    summary = struct(
        xxhash64("keys").alias("set_hash"),
        coalesce(
            reduce(lambda a, b: a.bitwiseXOR(b), map(col, wide_signature)), "short"
        ).alias("bits"),
        *_WIDE_SIGNATURE_COLUMNS,
        size.cast("long").alias("size"),
        F.slice("keys", 1, (size - _suffix_size(size, threshold)).cast("int")).alias(
            "prefix"
        ),
    )
    with_signatures = lines.withColumn(
        "in_order", when(size >= wide_from, sorted_indices)
    )
    # Compute the slices in a separate column so they use codegen instead of being interpreted with the lambdas.
    with_signatures = with_signatures.withColumn(
        "quarters", when(isnotnull("in_order"), word_slices)
    )
    # A lambda inside the summary struct would disable codegen for the whole struct.
    with_signatures = with_signatures.withColumns(
        wide_signature | {"short": when(size < wide_from, narrow_signature)}
    )
    return with_signatures.select(
        *lines.drop("keys").columns, inline(when(size > 0, array(summary)))
    )


def _suffix_size(size: Column, threshold: Fraction) -> Column:
    """Return the number of tokens after the prefix: the minimum overlap required for a match, minus one."""
    return call_function(
        "div", size.cast("long") * threshold.numerator - 1, lit(threshold.denominator)
    )


def _explode_prefix_tokens(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per prefix ``token``, where ``left`` counts the tokens from it to the end of the set."""
    exploded = lines.select(
        *passthrough_cols,
        *_SUMMARY_COLUMNS,
        posexplode("prefix").alias("position", "token"),
    )
    return exploded.withColumn("left", col("size") - col("position")).drop("position")


def _find_hot_tokens(lines: DataFrame) -> DataFrame | None:
    """Find tokens that occur in too many prefixes for one task, pre-filtering by frequency level before counting."""
    min_hot_key = (
        int(math.log2(TASK_ROWS.of(lines.sparkSession)) * _LEVELS_PER_DOUBLING)
        << _HASH_BITS
    )
    token_sets = (
        lines.where(array_max("prefix") >= min_hot_key)
        .select(*_SET_KEY_COLUMNS, "prefix")
        .distinct()
    )
    return find_hot_keys(token_sets.select(explode("prefix").alias("token")), ["token"])


def _assign_size_bands(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each entry per size band it can match in, adding a ``slot`` join key built from token and band.

    A pair's band is determined by its combined size. For each entry, the length filter gives a lower bound on that
    size and the position filter an upper bound, so most pairs these filters would reject are never compared.
    """
    ratio_sum = threshold.numerator + threshold.denominator
    min_combined_size = call_function(
        "div", col("size") * ratio_sum, lit(threshold.denominator)
    )
    max_combined_size = call_function(
        "div", col("left") * ratio_sum, lit(threshold.numerator)
    )
    bands = sequence(
        *[
            floor(log(size) / math.log(_BAND_RATIO))
            for size in (min_combined_size, max_combined_size)
        ]
    )
    banded = entries.withColumn("band", explode(bands))
    join_key = col("token").bitwiseXOR(col("band")).bitwiseAND(2**_SLOT_BITS - 1)
    return banded.withColumn("slot", join_key).drop("band")


def _join_entries(
    left: DataFrame,
    right: DataFrame,
    hot_tokens: DataFrame | None,
    condition: Column,
    how: str,
) -> DataFrame:
    """Sort-merge join prefix entries aliased ``a`` and ``b``. For hot tokens, salt ``b`` and replicate ``a``."""
    if hot_tokens is not None:
        left = replicate_per_salt(left, hot_tokens, ["token"])
        right = with_salt(right, hot_tokens, ["token"], "set_hash")
        condition &= col("a._salt") == col("b._salt")
    return left.alias("a").join(right.alias("b").hint("merge"), condition, how)


def _meets_jaccard_threshold(
    overlap: Column, combined_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with this overlap and combined size meet the threshold, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= combined_size * threshold.numerator
    )


def _hamming_distances() -> tuple[Column, Column]:
    """Return the Hamming distances of ``a`` and ``b`` for the narrow signature and the wide one (0 if missing)."""
    narrow_diff, *word_diffs = (
        col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))
        for name in ("bits", *_WIDE_SIGNATURE_COLUMNS)
    )
    first_word_diff = (
        narrow_diff.bitwiseXOR(word_diffs[0])
        .bitwiseXOR(word_diffs[1])
        .bitwiseXOR(word_diffs[2])
    )
    return bit_count(narrow_diff), coalesce(
        sum(bit_count(diff) for diff in (first_word_diff, *word_diffs)), lit(0)
    )


def _may_match(threshold: Fraction, max_overlap_col: str) -> Column:
    """Check whether ``a`` and ``b`` pass the bitmap filter and the length (``size``) or position (``left``) filter."""
    combined_size, (narrow_distance, wide_distance) = (
        col("a.size") + col("b.size"),
        _hamming_distances(),
    )
    distance_weight = threshold.denominator + threshold.numerator
    size_weight = threshold.denominator - threshold.numerator
    return (
        (narrow_distance * distance_weight <= combined_size * size_weight)
        & _meets_jaccard_threshold(
            least(f"a.{max_overlap_col}", f"b.{max_overlap_col}"),
            combined_size,
            threshold,
        )
        & (wide_distance * distance_weight <= combined_size * size_weight)
    )


def _find_sets_with_candidates(
    lines: DataFrame, duplicate_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return token sets that pass the filters with another set. The semi-join stops at an entry's first candidate."""
    token_sets = lines.select(*_SUMMARY_COLUMNS, "prefix")
    token_sets = token_sets.join(duplicate_sets, _SET_KEY_COLUMNS, "left_anti").union(
        token_sets.join(duplicate_sets, _SET_KEY_COLUMNS, "left_semi").distinct()
    )
    entries = _assign_size_bands(_explode_prefix_tokens(token_sets), threshold)
    join_condition = (col("a.slot") == col("b.slot")) & _may_match(threshold, "left")
    is_candidate = join_condition & (col("a.set_hash") != col("b.set_hash"))
    return (
        _join_entries(
            entries, entries, _find_hot_tokens(lines), is_candidate, "left_semi"
        )
        .select(*_SET_KEY_COLUMNS)
        .distinct()
    )


def _lookup_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the ``line`` at each ``place``, returning it once even if the input has duplicate rows."""
    locations_by_doc = locations.groupBy("place.doc_id", "place.text_hash").agg(
        collect_list("place").alias("places")
    )
    joined = join_null_safe(
        texts,
        broadcast_if_small(store(locations_by_doc, "places")),
        _TEXT_KEY_COLUMNS,
        "inner",
    )
    exploded = joined.select("places", split("text", "\n").alias("lines")).withColumn(
        "place", explode("places")
    )
    return exploded.select(
        "place", get("lines", col("place.line_no")).alias("line")
    ).distinct()


def _pair_with_earliest_lines(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each line with its closest leader (the earliest line per token and size). This resolves most duplicates."""
    entries = _explode_prefix_tokens(candidates, "place")
    # Near-duplicates share most of their prefix, so its first, middle and last tokens usually suffice to find them.
    # Lines left unmatched are compared against all candidates afterwards.
    position = col("size") - col("left")
    last_position = col("size") - _suffix_size(col("size"), threshold) - 1
    sampled_entries = entries.where(
        position.isin(lit(0), shiftright(last_position, 1), last_position)
    )
    earliest = sampled_entries.groupBy("token", "size").agg(
        F.min(struct("place", *_SUMMARY_COLUMNS, "left")).alias("leader")
    )
    leaders = store(
        earliest.select("token", "leader.*"), "leaders", _PLAIN_ENCODING_OPTIONS
    )
    joined = entries.alias("a").join(leaders.alias("b"), "token")
    candidate_pairs = joined.where(
        _may_match(threshold, "left") & (col("b.place") < col("a.place"))
    )
    closest_leader = F.min(struct(_hamming_distances()[1], "b.place"))["place"]
    return candidate_pairs.groupBy("a.place").agg(closest_leader.alias("earlier"))


def _pair_with_all_candidates(
    unmatched: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each unmatched line with every earlier line that passes the filters."""
    join_condition = (col("a.token") == col("b.token")) & _may_match(threshold, "size")
    unmatched_entries = _explode_prefix_tokens(unmatched, "place")
    candidate_entries = _explode_prefix_tokens(candidates, "place")
    joined = _join_entries(
        unmatched_entries,
        candidate_entries,
        _find_hot_tokens(candidates),
        join_condition & (col("b.place") < col("a.place")),
        "inner",
    )
    # The join finds every shared token until either prefix ends, so only the remaining overlap needs an upper bound.
    max_suffix_size = _suffix_size(F.max(greatest("a.size", "b.size")), threshold)
    tokens_after_last_match = F.min(least("a.left", "b.left")) - 1
    max_overlap = count("*") + least(max_suffix_size, tokens_after_last_match)
    can_meet_threshold = _meets_jaccard_threshold(
        max_overlap, F.max(col("a.size") + col("b.size")), threshold
    )
    pairs = joined.groupBy("a.place", col("b.place").alias("earlier")).agg(
        can_meet_threshold.alias("passes")
    )
    return pairs.where("passes").drop("passes")


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``place`` of each line that matches a paired ``earlier`` line by exact Jaccard similarity."""
    lines = candidates.select("place", "line")
    line_pairs = pairs.join(lines, "place").join(
        lines.toDF("earlier", "other"), "earlier"
    )
    tokens = struct(*[_tokens(col(name)).alias(name) for name in ("line", "other")])
    intersection_size, union_size = (
        F.size(set_op("line", "other")).cast("long")
        for set_op in (array_intersect, array_union)
    )
    is_match = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return (
        line_pairs.select("place", inline(array(tokens)))
        .where(is_match)
        .select("place")
        .distinct()
    )
