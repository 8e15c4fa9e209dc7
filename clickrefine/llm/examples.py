"""Sampling of labelled examples for the classifiers, with a size limit independent of the corpus size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrefine.llm.tasks import sanitised_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in `fold`, assigned by the CRC-32 of `doc_id`. Null ids match no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return a uniform, deterministic sample of at most `limit` labelled documents as (lot, text, label).

    Null labels and labels with no matching document are ignored. Labels are averaged per document, then across
    duplicate texts. If an id has multiple texts, the minimum is used. `lot` is a hash of the text.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(sanitised_text()).alias("text"))
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
        .select(F.xxhash64("text").alias("lot"), "text", "label")
    )
