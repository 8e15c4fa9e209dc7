"""Queries that run the operators with production settings on the tables in a data directory.

Large outputs (token ids, texts) are reported as digests, so results can be compared across runs or tools. For
supervised operators, a fixed subset of documents is excluded from training and flagged `held_out`, so accuracy
can be measured from the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrefine.llm import bpe, packing
from clickrefine.llm.examples import in_fold
from clickrefine.llm.language import fit_language_model, identify_languages
from clickrefine.llm.near_duplicates import find_near_duplicates
from clickrefine.llm.neighbours import find_nearest_neighbours
from clickrefine.llm.quality_classifier import fit_quality_model, score_quality
from clickrefine.llm.quality_rules import evaluate_quality
from clickrefine.llm.substrings import remove_duplicate_substrings
from clickrefine.llm.token_counts import count_tokens
from clickrefine.llm.toxicity import fit_toxicity, score_toxicity

END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
# Toxic examples are graded mild, moderate or severe.
SEVERITY_GRADES = 3
QUERY_STRIDE = 20
NEIGHBOURS = 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    decoded_df = bpe.decode(bpe.encode(_read_texts(spark, data_dir)))
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its nearest labelled neighbours."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and return the position of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return one row per piece, with its token `ids` and their checksum."""
    pieces = packing.explode_pieces(
        packing.pack_sequences(docs, end_id=END_OF_DOCUMENT_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and number of monolingual spans."""
    held_out = in_fold(4, 2)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions_df = identify_languages(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, and return each document's removed word count and a digest of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")),
            r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+",
            " ",
        )
    )
    deduplicated_df = remove_duplicate_substrings(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and the outlier check."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds `TOKEN_LIMIT`."""
    return count_tokens(_read_texts(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, and its expected severity from 0 to 3."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(10, 0)
    model = fit_toxicity(
        docs,
        read_table(spark, data_dir, "labels").filter(~held_out),
        flag_grades=SEVERITY_GRADES,
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", "toxic", "score", "severity", "grade", held_out.alias("held_out")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained representative."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top `NEIGHBOURS` matches of each one whose id is divisible by `QUERY_STRIDE`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
