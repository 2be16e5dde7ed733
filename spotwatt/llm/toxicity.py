"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Every window of a document
is compressed with both, and the document's feature is its peak saving: the most bytes the toxic dictionary saves on
any window. Thresholds calibrated on the labelled documents map that saving to a probability.

Two design choices make a single abusive word detectable in a long text:

* Words are encoded as fixed-width hashes, one for the stem and one for the whole word. A match then saves the
  same number of bytes in any language, and substrings shared by unrelated words save nothing.
* The dictionaries are trained discriminatively. Zstandard's own trainer selects frequent content, which is the
  same common vocabulary in both classes; here they share that vocabulary and differ only in class-specific terms.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from spotwatt.llm.batches import limit_arrow_batch_size
from spotwatt.llm.staging import broadcast_if_small, store
from spotwatt.sources.storage import temporary_scratch

_STEM_LETTERS = 5
_WORD_BYTES = 16
_ASCII_WORD = bytes(bytes([byte]).isalnum() or byte == ord("_") for byte in range(256))
# Zstandard stores a block uncompressed unless the gain is significant. Padding makes every window compressible.
_PADDING = bytes(48)


@dataclass(frozen=True)
class ToxicityParams:
    """Training hyperparameters.

    A term is a candidate for a class if it occurs in at least ``min_documents`` documents of that class and is
    ``min_lift`` times as frequent there as in the other. Terms are counted over all labelled documents. Dictionary
    terms are then selected from the top ``max_terms`` candidates per class, using a sample of at most
    ``sample_postings`` (document, term) pairs.
    """

    window_words: int = 16
    min_documents: int = 3
    min_lift: float = 40.0
    max_terms: int = 20_000
    everyday_terms: int = 512
    sample_postings: int = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries and the calibrated mapping from bytes saved to toxicity probability."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    thresholds: tuple[int, ...]
    probabilities: tuple[float, ...]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()
) -> ToxicityModel:
    """Train a model on the documents (``doc_id``, ``text``) that have a label (``doc_id``, ``toxic`` of 0 or 1).

    Null labels and null ids are ignored, conflicting labels for a document resolve to toxic, and duplicate texts
    count once. If there are no toxic examples, the model predicts every document as non-toxic.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with temporary_scratch(docs.sparkSession):
        doc_labels = (
            labels.where(col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg((F.max("toxic") == 1).alias("toxic"))
        )
        labelled = docs.select("doc_id", "text").join(
            broadcast_if_small(store(doc_labels, "labels")), "doc_id"
        )
        examples = store(labelled.select("text", "toxic").distinct(), "examples")
        toxic_dict, ordinary_dict = _train_dictionaries(examples, params)
        saving = _make_peak_saving_udf(toxic_dict, ordinary_dict, params.window_words)(
            "text"
        ).alias("saving")
        # Safe to collect: there is one row per distinct saving, which is bounded by the window size.
        histogram = (
            examples.select(saving, "toxic")
            .groupBy("saving")
            .agg(count_if("toxic"), count("*"))
        )
        return ToxicityModel(
            toxic_dict,
            ordinary_dict,
            params.window_words,
            *_calibrate(sorted(histogram.collect())),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's ``text``, adding ``saved_bytes``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

    Every window of a text is evaluated. Null or empty text saves zero bytes and is scored accordingly.
    Existing columns with these names are overwritten. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    saving = _make_peak_saving_udf(
        model.toxic_dictionary, model.ordinary_dictionary, model.window_words
    )("text")
    score = lit(model.probabilities[0])
    for threshold, probability in zip(model.thresholds, model.probabilities[1:]):
        score = when(col("saved_bytes") >= threshold, probability).otherwise(score)
    return docs.withColumn("saved_bytes", saving).withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted as toxic, leaving the input columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("predicted") == 0).select("row.*")


def _encode_terms(texts: pa.Array) -> Iterator[bytes]:
    """Encode each text as a sequence of stem and word hashes. Each distinct word is hashed once per batch."""
    words, text_offsets = _tokenize_casefolded(texts)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [
            digest(f"{word[:_STEM_LETTERS]}-".encode()) + digest(word.encode())
            for word in vocabulary
        ]
    )
    hashes, indices = np.frombuffer(hashes, f"V{_WORD_BYTES}"), words.indices.to_numpy()
    # Python workers are reused across tasks and would otherwise retain the dictionary encoder's hash table memory.
    pa.default_memory_pool().release_unused()
    return (
        hashes.take(indices[start:end]).tobytes()
        for start, end in pairwise(text_offsets)
    )


def _tokenize_casefolded(texts: pa.Array) -> tuple[pa.Array, list[int]]:
    """Return the case-folded words (runs of letters, digits and underscores) and each text's offset into them."""
    casefolded = [f" {text.as_py() or ''} ".casefold().encode() for text in texts]
    content = b"".join(casefolded)
    text_starts = np.cumsum([0, *map(len, casefolded)])
    data = np.frombuffer(content, np.uint8)
    in_word = np.frombuffer(content.translate(_ASCII_WORD), bool).copy()
    is_multibyte = data >= 0x80
    codepoints = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_alnum = np.bincount(codepoints) > 0
    is_alnum[np.flatnonzero(is_alnum)] = [
        chr(codepoint).isalnum() for codepoint in np.flatnonzero(is_alnum)
    ]
    in_word[is_multibyte] = np.repeat(
        is_alnum[codepoints],
        np.uint8(2) + (codepoints >= 0x800) + (codepoints >= 0x10000),
    )
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[in_word])
    )
    return words, np.searchsorted(starts, text_starts).tolist()


def _distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def deduplicate(hashes: bytes) -> np.ndarray:
        terms = np.sort(np.frombuffer(hashes, "<i8"))
        return np.append(terms[:1], terms[1:][terms[1:] != terms[:-1]])

    for texts in batches:
        yield pa.array(
            [deduplicate(hashes) for hashes in _encode_terms(texts)],
            pa.list_(pa.int64()),
        )


def _train_dictionaries(
    examples: DataFrame, params: ToxicityParams
) -> tuple[bytes, bytes]:
    """Build the toxic and ordinary dictionaries.

    Each contains its class-specific terms followed by the common terms, which get the same match offsets in both.
    """
    terms = arrow_udf(_distinct_terms, "array<bigint>")("text")
    postings = examples.select(
        xxhash64("text").alias("example"), "toxic", terms.alias("terms")
    )
    postings = store(postings, "terms").select(
        "example", "toxic", explode("terms").alias("term")
    )
    counts = store(
        postings.groupBy("term").agg(
            count_if("toxic").alias("n_toxic"), count("*").alias("n")
        ),
        "terms",
    )
    n_toxic, n_examples = examples.agg(count_if("toxic"), count("*")).first()
    n_terms = counts.count()

    def select_class_terms(is_toxic: bool) -> list[int]:
        n_class = n_toxic if is_toxic else n_examples - n_toxic
        class_support = col("n_toxic") if is_toxic else col("n") - col("n_toxic")
        # Smooth with a fractional pseudocount, since absence from a much smaller class is weak evidence.
        other_support = col("n") - class_support + n_class / (n_examples + 1)
        has_min_lift = class_support * float(n_examples - n_class) > other_support * (
            params.min_lift * n_class
        )
        # At this support, no term in the vocabulary is expected to be exclusive to the class by chance.
        significant_support = math.log(n_terms + 1) / -math.log(
            (n_class + 1) / (n_examples + 2)
        )
        has_min_support = class_support >= max(
            params.min_documents, significant_support / 2
        )
        candidates = counts.where(has_min_lift & has_min_support).select(
            "term", class_support.alias("support")
        )
        top_terms = candidates.orderBy(desc("support"), "term").limit(params.max_terms)
        matched = postings.where(col("toxic") == is_toxic).join(
            broadcast(top_terms), "term"
        )
        sample = (
            matched.select("example", "term", "support")
            .orderBy("example", "term")
            .limit(params.sample_postings)
        )
        return _select_covering_terms(
            sample.toArrow(), significant_support, params.min_documents
        )

    toxic_terms = select_class_terms(True)
    ordinary_terms = select_class_terms(False)
    most_frequent = {
        row.term
        for row in counts.orderBy(desc("n"), "term").take(params.everyday_terms)
    }
    common_terms = sorted(most_frequent.difference(toxic_terms, ordinary_terms))
    return tuple(
        _PADDING + np.array(class_terms + common_terms, "<i8").tobytes() + _PADDING
        for class_terms in (toxic_terms, ordinary_terms)
    )


def _select_covering_terms(
    postings: pa.Table, significant_support: float, min_documents: int
) -> list[int]:
    """Greedily select terms, in descending order of support, that cover documents no earlier term covers.

    This excludes rare words that only happen to occur in a heavily duplicated toxic text. A term with support
    comparable to the maximum is also selected, unless it almost always co-occurs with a single selected term.
    """
    examples_by_term = defaultdict(set)
    for example, term, support in zip(*postings.to_pydict().values()):
        examples_by_term[support, term].add(example)
    high_support = max(
        [significant_support, *(support / 3 for support, _ in examples_by_term)]
    )
    selected, covered = {}, set()
    for (support, term), examples in sorted(examples_by_term.items(), reverse=True):
        is_strong_predictor = support >= high_support and all(
            len(examples - other) >= min_documents for other in selected.values()
        )
        if is_strong_predictor or len(examples - covered) >= (
            1 if support >= significant_support else min_documents
        ):
            selected[term] = examples
            covered |= examples
    return list(selected)


def _make_compressor(dict_content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _make_peak_saving_udf(
    toxic_dict: bytes, ordinary_dict: bytes, window_words: int
) -> Callable[[str], Column]:
    """Create a UDF that returns the maximum number of bytes the toxic dictionary saves on any window of a text."""
    window_bytes = window_words * _WORD_BYTES

    def peak_saving(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_toxic = _make_compressor(toxic_dict)
        compress_ordinary = _make_compressor(ordinary_dict)

        def compute_peak_saving(hashes: bytes) -> int:
            windows = (
                hashes[start : start + window_bytes] + _PADDING
                for start in range(0, len(hashes), window_bytes)
            )
            return max(
                (
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                default=0,
            )

        for texts in batches:
            yield pa.array(
                [compute_peak_saving(hashes) for hashes in _encode_terms(texts)],
                pa.int32(),
            )

    return arrow_udf(peak_saving, "int")


def _calibrate(
    histogram: list[tuple[int, int, int]],
) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """Fit an isotonic regression on bytes saved, returning the thresholds between bins and each bin's probability."""

    def estimate_probability(bin_stats: tuple[int, int, int, int]) -> float:
        # Smooth with one pseudo-observation, weighted towards non-toxic, so sparse bins aren't overconfident.
        return (bin_stats[2] + 0.25) / (bin_stats[3] + 1)

    bins = []
    for saving, n_toxic, n_all in histogram or [(0, 0, 0)]:
        current_bin = (saving, saving, n_toxic, n_all)
        while bins and estimate_probability(bins[-1]) >= estimate_probability(
            current_bin
        ):
            min_saving, _, prev_n_toxic, prev_n_all = bins.pop()
            current_bin = (
                min_saving,
                saving,
                current_bin[2] + prev_n_toxic,
                current_bin[3] + prev_n_all,
            )
        bins.append(current_bin)
    midpoints = [(lower[1] + upper[0] + 1) // 2 for lower, upper in zip(bins, bins[1:])]
    return tuple(midpoints), tuple(map(estimate_probability, bins))
