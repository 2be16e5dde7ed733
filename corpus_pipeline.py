"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. See each operator's documentation for how it handles edge cases.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from spotwatt.llm import queries
from spotwatt.llm.line_dedup import drop_repeated_lines
from spotwatt.llm.mixing import sample_mixture
from spotwatt.llm.simhash import drop_near_duplicates
from spotwatt.llm.staging import materialize_result
from spotwatt.llm.tables import read_corpus_table
from spotwatt.llm.toxicity import drop_toxic
from spotwatt.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and update ``n_chars``. Drop documents that become blank as a result."""
    deduped_df = drop_repeated_lines(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    is_unchanged = col("n_removed") == 0
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    output_rows = when(is_unchanged, array("row")).when(
        col("text").rlike(r"\S"), array(updated_row)
    )
    return deduped_df.select(inline(output_rows))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null texts and texts with no words form a single group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights. A null source or language is weighted like any other value."""
    profiles_df = docs.select(struct("*").alias("row"), *queries.mixture_columns())
    return (
        sample_mixture(profiles_df, queries.MIXTURE_TARGETS, queries.MIXTURE_SHARE)
        .where("sampled")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``tokens`` with digests of the tokens and decoded text. Null text yields no tokens."""
    return queries.tokenize_and_check(docs, keep_tokens=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, lambda: stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training mixture."
    )
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
