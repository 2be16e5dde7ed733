"""Language identification for web pages by Bayesian fusion of four kinds of evidence.

The posterior P(language | page) is proportional to

    P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The text likelihood comes from a byte trigram model trained on labelled documents. The other terms are estimated
from the pages themselves, by summing their text-only language probabilities (soft votes) per declared language and
per host. Priors are smoothed hierarchically: host towards domain, domain towards suffix, and suffix towards the
global distribution. Estimates are leave-one-out: a page's own vote is excluded from the sums used to score it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    exp,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    substring_index,
    transform,
    when,
    zip_with,
)

from spotwatt.llm.batches import limit_arrow_batch_size
from spotwatt.llm.staging import broadcast_if_small, store

# Together with the bucket count, this caps the collected and broadcast model at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_CHUNK_BYTES = 1024**2

# Ordered from least to most specific.
_URL_LEVELS = ("suffix", "domain", "host")
# Prior probability that a declared language is correct.
_DECLARED_LANGUAGE_CONFIDENCE = 0.8

_HOST_PATTERN = r"^[^/?#]*://(?:[^/?#]*@)?([^/?#:]*)"
# Only unclosed comments, scripts and styles match to the end of the page. For an unclosed nav or footer, only the tag
# is removed. The search for its closing tag stops at the next tag of that name, so matching takes linear time even on
# a page with many of them.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)"
    r"|<(nav|footer)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2[^<>]*+>"
    r"|<[^<>]*+>|&#?\w++;"
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the trigram hash buckets, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a trigram model on ``text`` labelled by ``lang``. Rows with a null in either column are ignored."""
    limit_arrow_batch_size(docs.sparkSession)
    labelled_docs = docs.select("lang", "text").dropna()
    languages = sorted(
        row.lang
        for row in docs.select("lang").dropna().distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 2**_BUCKET_BITS), np.int64)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for buckets, _ in _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts[languages.index(language.as_py())] += np.bincount(
                        buckets, minlength=counts.shape[1]
                    )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "n": counts.ravel()[nonzero_cells]}
        )

    partial_counts = labelled_docs.mapInArrow(count_trigrams, "cell BIGINT, n BIGINT")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    # Smooth with a fixed uniform weight so that unseen trigrams do not favour the language with the least data.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 10.0
) -> DataFrame:
    """Return the ``language``, ``confidence`` and evidence for each row of ``page_id``, ``url`` and ``html``.

    The evidence columns are ``text_language`` (the text-only prediction), ``declared``, ``host`` and ``suffix``.
    ``smoothing`` is the pseudo-count of pages added to each group's estimate from its parent level. Null, empty or
    unparseable evidence is ignored, so a page with none gets the most common language. Ties are broken alphabetically,
    and a model with no languages yields null. Duplicate rows are all counted and returned.
    """
    limit_arrow_batch_size(pages.sparkSession)
    n_languages = len(model.languages)
    languages = lit(list(model.languages)).cast("array<string>")
    evidence = store(_extract_evidence(pages, model), "language-evidence")
    zero_vote = array_repeat(lit(0.0), n_languages)
    evidence = evidence.withColumn(
        "vote", when(col("has_text"), _softmax("text_evidence")).otherwise(zero_vote)
    )
    df = _with_prior(evidence, n_languages, smoothing)
    df = _with_declared_likelihood(df, evidence, languages, n_languages, smoothing)
    context_scores = zip_with(
        "prior",
        "declared_likelihood",
        lambda prior, likelihood: log(prior * likelihood),
    )
    fused_scores = zip_with(
        "text_evidence",
        context_scores,
        lambda text_score, context_score: text_score + context_score,
    )

    def predict_language(scores_col: str) -> Column:
        return get(
            languages,
            (array_position(scores_col, array_max(scores_col)) - 1).cast("int"),
        )

    return df.withColumn("fused", fused_scores).select(
        "page_id",
        predict_language("fused").alias("language"),
        array_max(_softmax("fused")).alias("confidence"),
        when(col("has_text"), predict_language("text_evidence")).alias("text_language"),
        "declared",
        "host",
        "suffix",
    )


def _with_prior(evidence: DataFrame, n_languages: int, smoothing: float) -> DataFrame:
    """Add each page's ``prior``. Each level excludes the pages of the next narrower level to avoid double counting."""
    hosts = store(
        evidence.groupBy(*_URL_LEVELS).agg(
            _sum_votes("vote", n_languages).alias("host_votes")
        ),
        "hosts",
    )
    vote_sum = _sum_votes("host_votes", n_languages)
    host_stats = hosts
    for level in _URL_LEVELS[:-1]:
        level_votes = store(
            hosts.groupBy(level).agg(vote_sum.alias(f"{level}_votes")), level
        )
        host_stats = host_stats.join(broadcast_if_small(level_votes), level)
    df = evidence.join(
        broadcast_if_small(store(host_stats.drop(*_URL_LEVELS[:-1]), "priors")),
        "host",
        "left",
    )

    global_votes = lit(hosts.agg(vote_sum).first()[0]).cast("array<double>")
    votes_by_level = [
        global_votes,
        *(coalesce(f"{level}_votes", "vote") for level in _URL_LEVELS),
        col("vote"),
    ]
    df = df.withColumn("prior", _normalize_weights(array_repeat(lit(1.0), n_languages)))
    for parent_votes, child_votes in pairwise(votes_by_level):
        df = df.withColumn(
            "prior",
            _normalize_weights(
                _smooth_votes(
                    _subtract_votes(parent_votes, child_votes), col("prior"), smoothing
                )
            ),
        )
    return df


def _with_declared_likelihood(
    df: DataFrame,
    evidence: DataFrame,
    languages: Column,
    n_languages: int,
    smoothing: float,
) -> DataFrame:
    """Add ``declared_likelihood``, P(declared | language), estimated from the other pages that declare a language."""
    by_declared = evidence.where(isnotnull("declared")).groupBy("declared")
    declared_votes = store(
        by_declared.agg(_sum_votes("vote", n_languages).alias("declared_votes")),
        "declared",
    )
    totals = lit(
        declared_votes.agg(_sum_votes("declared_votes", n_languages)).first()[0]
    ).cast("array<double>")
    mismatch_probability = (1 - _DECLARED_LANGUAGE_CONFIDENCE) / max(n_languages, 1)
    prior = transform(
        languages,
        lambda language: when(
            language == col("declared"), _DECLARED_LANGUAGE_CONFIDENCE
        ).otherwise(mismatch_probability),
    )
    smoothed_votes = _smooth_votes(
        _subtract_votes(col("declared_votes"), col("vote")), prior, smoothing
    )
    likelihood = zip_with(
        smoothed_votes,
        _subtract_votes(totals, col("vote")),
        lambda count, total: count / (total + smoothing),
    )
    df = df.join(broadcast_if_small(declared_votes), "declared", "left")
    return df.withColumn(
        "declared_likelihood", coalesce(likelihood, array_repeat(lit(1.0), n_languages))
    )


def _extract_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's URL parts, declared language and text scores. This is the only pass over the HTML."""
    log_probs = model.log_probabilities

    def compute_log_likelihoods(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(log_probs)))
        for buckets, row_indices in _hash_trigrams(texts):
            starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
            for i, language_log_probs in enumerate(log_probs):
                scores[row_indices[starts], i] += np.add.reduceat(
                    language_log_probs.take(buckets), starts, dtype=np.float64
                )
        # Each byte appears in three trigrams, so divide by three to count it once.
        return pa.array(list(scores / 3), pa.list_(pa.float64()))

    def extract_lowercase(column: Column | str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))

    host = rtrim(extract_lowercase("url", _HOST_PATTERN), lit("."))
    plain_text = regexp_replace(coalesce("html", lit("")), _BOILERPLATE_PATTERN, " ")
    evidence = pages.select(
        "page_id",
        host.alias("host"),
        substring_index(host, ".", -2).alias("domain"),
        substring_index(host, ".", -1).alias("suffix"),
        coalesce(
            *[
                extract_lowercase("html", pattern)
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            ]
        ).alias("declared"),
        arrow_udf(compute_log_likelihoods, "array<double>")(plain_text).alias(
            "text_evidence"
        ),
    )
    return evidence.withColumn("has_text", array_min("text_evidence") < 0)


def _hash_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket and row index of each trigram centred on a letter, in chunks of bounded size."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    end_offsets = np.cumsum(pc.binary_length(padded).to_numpy())
    translation_table = bytes(
        byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32
        for byte in range(256)
    )
    for start in range(0, end_offsets[-1] - 2 if len(end_offsets) else 0, _CHUNK_BYTES):
        chunk = padded.buffers()[2][
            start : min(start + _CHUNK_BYTES + 2, end_offsets[-1])
        ]
        normalized = np.frombuffer(
            chunk.to_pybytes().translate(translation_table), np.uint8
        ).astype(np.uint32)
        lengths = np.diff(
            np.clip(end_offsets - start - 1, 0, len(normalized) - 2), prepend=0
        )
        is_letter = normalized[1:-1] != 32
        codes = (normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:])[
            is_letter
        ]
        # Fibonacci hashing: the golden ratio multiplier spreads the codes evenly over the high bits.
        buckets = (codes * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        yield buckets.astype(np.intp), np.repeat(
            np.arange(len(end_offsets), dtype=np.int32), lengths
        )[is_letter]


def _softmax(scores_col: str) -> Column:
    """Convert an array of log scores to probabilities."""
    max_scores = array_repeat(array_max(scores_col), size(scores_col))
    return _normalize_weights(
        zip_with(
            scores_col, max_scores, lambda score, max_score: exp(score - max_score)
        )
    )


def _sum_votes(votes_col: str, n_languages: int) -> Column:
    sums = [coalesce(F.sum(col(votes_col)[i]), lit(0.0)) for i in range(n_languages)]
    return array(*sums).cast("array<double>")


def _subtract_votes(votes: Column, excluded_votes: Column) -> Column:
    return zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )


def _smooth_votes(votes: Column, prior: Column, smoothing: float) -> Column:
    return zip_with(
        votes, prior, lambda count, probability: count + smoothing * probability
    )


def _normalize_weights(weights: Column) -> Column:
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    return zip_with(
        weights,
        array_repeat(total, array_size(weights)),
        lambda weight, weight_sum: weight / weight_sum,
    )
