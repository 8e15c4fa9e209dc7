"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Every stage but the
last returns the documents schema. Cheap filters run first, and document deduplication runs before substring
deduplication so that duplicates are dropped rather than left with most of their text removed.

All stages process texts without truncation and return no rows for empty input. The filters pass extra columns
through unchanged, regardless of name. Duplicate rows are treated identically, except that `near_dedup` keeps one.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from clickrefine.llm.near_duplicates import drop_near_duplicates
from clickrefine.llm.quality_rules import drop_poor_quality
from clickrefine.llm.queries import pack_documents, read_table
from clickrefine.llm.substrings import remove_duplicate_substrings
from clickrefine.scratch import stage_with_cleanup, temporary_stages
from clickrefine.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or statistical outliers for their language and source."""
    return drop_poor_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are not predominantly in one of the languages labeled in the `lang` column.

    Texts that are null or contain no letters are dropped; a null `lang` alone does not drop a document. If no
    document has a `lang`, there are no training labels and all documents are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    pred_df = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return pred_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group, plus all documents with no words or no ID."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate substrings after their first occurrence and update `n_chars`.

    Documents with every word removed are dropped. Those with none removed, including null or empty ones, are unchanged.
    """
    dedup_df = remove_duplicate_substrings(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    )
    unchanged = F.col("n_removed") == 0
    n_chars = F.when(unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        dedup_df.filter(unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, one row per segment. A null text yields only its EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(partial(stage_fn, spark, docs, data_dir)).rows
    return docs


@temporary_stages()
def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder to create for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
