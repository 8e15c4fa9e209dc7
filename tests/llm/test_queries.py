"""Test queries on a data directory: exact ones against SQL or the tokenizers library, models on held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickrefine.llm import queries
from clickrefine.llm.__main__ import main
from clickrefine.statements import load_sql
from tests.comparison import assert_matches_sql, assert_rows, assert_scalable_plan
from tests.llm import brute_force

TABLES = ("documents", "labels", "embeddings")
SQL_CHECKED_QUERIES = (
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.nearest_vectors,
)
MODEL_QUERIES = {
    queries.quality_scores: ("labels", "quality", "predicted", (3, 1), 0.98),
    queries.document_languages: ("documents", "lang", "lang_pred", (4, 2), 0.98),
    queries.toxicity_scores: ("labels", "toxic", "toxic", (10, 0), 0.9),
}
OTHER_QUERIES = (
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.token_counts,
)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_CHECKED_QUERIES)
def test_query_matches_reference_sql(spark, shop_dir, written_plans, query):
    result_df = query(spark, shop_dir)
    assert_scalable_plan(result_df, written_plans)
    assert_matches_sql(result_df, load_sql(query.__name__), shop_dir)


def test_token_digests_match_library(spark, shop_dir, library_tokenizer):
    texts = read(shop_dir, "documents").set_index("doc_id").text.to_dict()
    token_ids = {
        doc_id: library_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    digests = [
        (
            n,
            len(token_ids[n]),
            sha256(",".join(map(str, token_ids[n]))),
            sha256(texts[n]),
        )
        for n in texts
    ]
    assert_rows(queries.bpe_round_trip(spark, shop_dir), digests)
    counts = [
        (n, len(texts[n].encode()), len(token_ids[n]), len(token_ids[n]) > 512)
        for n in texts
    ]
    assert_rows(queries.token_counts(spark, shop_dir), counts)

    pieces_pdf = queries.packed_pieces(spark, shop_dir).toPandas()
    for piece in pieces_pdf.itertuples():
        expected_ids = np.array([*token_ids[piece.doc_id], 1], "<u4")[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    assert (
        pieces_pdf.length.sum()
        == sum(len(ids) + 1 for ids in token_ids.values())
        > 0.99 * 2048 * pieces_pdf.sequence_id.nunique()
    )


def test_quality_verdicts_match_labels_for_documents_passing_base_rules(
    spark, shop_dir, written_plans
):
    result_df = queries.quality_verdicts(spark, shop_dir)
    assert_scalable_plan(result_df, written_plans)
    docs_pdf = read(shop_dir, "documents")
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    ]
    assert_rows(result_df.select(result_df.columns[:6]), expected)
    labelled_pdf = (
        result_df.where("NOT base_failed").toPandas().merge(read(shop_dir, "labels"))
    )
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1)).all()


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_predicts_held_out_labels_without_leakage(spark, shop_dir, tmp_path, query):
    label_table, label_col, prediction_col, (n_folds, held_out_fold), min_accuracy = (
        MODEL_QUERIES[query]
    )
    result_pdf = query(spark, shop_dir).toPandas().set_index("doc_id").sort_index()
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % n_folds == held_out_fold for n in result_pdf.index
    ]
    tables = {name: read(shop_dir, name) for name in TABLES}
    is_held_out = tables[label_table].doc_id.map(result_pdf.held_out)
    held_out_pdf = tables[label_table][is_held_out]
    assert (
        held_out_pdf.doc_id.map(result_pdf[prediction_col]) == held_out_pdf[label_col]
    ).mean() >= min_accuracy

    tables[label_table].loc[is_held_out, label_col] = held_out_pdf[label_col].iloc[0]
    for name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    pd.testing.assert_frame_equal(
        query(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index(),
        result_pdf,
    )


@pytest.mark.parametrize(
    "query", [*SQL_CHECKED_QUERIES, *MODEL_QUERIES, *OTHER_QUERIES]
)
def test_empty_tables_return_no_rows(spark, shop_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{shop_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_report(spark, shop_dir, tmp_path):
    main(["token_counts", shop_dir, str(tmp_path / "counts.parquet")])
    assert len(read(str(tmp_path), "counts")) == len(read(shop_dir, "documents"))
