"""Predefined queries over the corpus operators. Each query takes a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    size,
    struct,
)

from spotwatt.llm import bpe
from spotwatt.llm.exact_dedup import find_duplicates
from spotwatt.llm.language import identify_languages, train_language_model
from spotwatt.llm.line_dedup import drop_repeated_lines
from spotwatt.llm.mixing import lexical_topic, sample_mixture, word_count
from spotwatt.llm.neighbors import find_near_duplicate_vectors
from spotwatt.llm.simhash import find_near_duplicate_groups
from spotwatt.llm.staging import store
from spotwatt.llm.tables import read_corpus_table
from spotwatt.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from spotwatt.llm.url_filter import (
    apply_url_rules,
    mine_rules,
    create_rules_table,
    url_path,
)
from spotwatt.llm.warc import archive_pages, restore_pages
from spotwatt.sources.storage import new_scratch_path

# Each category's target share is proportional to its token count raised to this power, which downweights large ones.
MIXTURE_TARGETS = {"topic": 0.7, "lang": 0.7, "source": 0.5}
MIXTURE_SHARE = 0.5

# (host, path prefix, verdict)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "saved_bytes"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, using text likelihoods learned from all documents."""
    model = train_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size, digest and record metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    n_bytes = octet_length("payload").cast("long")
    digest = sha1("payload")
    restored = restore_pages(
        spark,
        archive_dir,
        struct(n_bytes.alias("payload_bytes"), digest.alias("payload_digest")),
    )
    return restored.select("page_id", "content.*", "record_type", "refers_to")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability, raked by source, language and topic, and whether it was sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sample_mixture(
        store(docs.select(*mixture_columns()), "profiles"),
        MIXTURE_TARGETS,
        MIXTURE_SHARE,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and the smallest ``vec_id`` in its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_and_check(
        read_corpus_table(spark, data_dir, "documents"), keep_tokens=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to rules mined from the labelled pages.

    A page maps to the document whose id ends its URL path, and is ``bad`` if that document is labelled toxic or
    low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_path("url"), r"/(\d+)[^/]*/?$", 1).try_cast("long")
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = store(
        labels.agg(F.max((col("toxic") == 1) | (col("quality") == 0)).alias("bad")),
        "labels",
    )
    mined_rules = mine_rules(
        store(
            pages.withColumn("doc_id", doc_id).join(labels, "doc_id"), "labelled-urls"
        )
    )
    return apply_url_rules(
        pages, create_rules_table(spark, URL_RULES), mined_rules
    ).drop("url")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text, ignoring whitespace."""
    return find_duplicates(read_corpus_table(spark, data_dir, "documents"))


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents that have a label in ``data_dir`` and are not held out."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out()),
    )


def mixture_columns() -> list[Column]:
    """Return the document columns required for mixture sampling."""
    derived_cols = lexical_topic("text").alias("topic"), word_count("text").alias(
        "n_tokens"
    )
    return [col("doc_id"), col("source"), col("lang"), *derived_cols]


def tokenize_and_check(
    docs: DataFrame, keep_tokens: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    With ``keep_tokens``, the ``tokens`` column holds the token ids as little-endian unsigned 32-bit integers.
    """
    vocabulary = bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded = bpe.encode(docs, vocabulary)
    encoded = encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2("tokens", 256)}
    )
    decoded = bpe.decode(encoded if keep_tokens else encoded.drop("tokens"), vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
