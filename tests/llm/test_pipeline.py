import pytest

import corpus_pipeline
from tests.builders import values
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_prose,
)

COLUMNS = "lang string, source string, n_chars long"
FILTER_STAGES = dict(corpus_pipeline.STAGES[:-1])


def test_each_stage_removes_only_its_target_documents(
    spark, draw, tmp_path, library_tokenizer
):
    texts = {doc_id: generate_prose(draw, 240) for doc_id in range(60)}
    unique_prefix = generate_prose(draw, 240)
    passage = texts[3].split("\n", 10)[-1]
    texts |= {
        100: texts[0].replace(" ", " | "),
        101: generate_prose(draw, 240, "east"),
        102: replace_random_words(draw, texts[2], 2),
        103: f"{unique_prefix}\n{passage}",
        104: passage,
    }
    rows = [
        (n, text, None if n == 101 else "north", "web", len(text))
        for n, text in texts.items()
    ]
    docs_df = make_documents_df(spark, rows, COLUMNS)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    remaining_ids = sorted(texts)
    for stage, removed_id in zip(
        FILTER_STAGES.values(), (100, 101, 102, 104), strict=True
    ):
        docs_df = make_documents_df(
            spark, stage(spark, docs_df, str(tmp_path)).collect(), COLUMNS
        )
        remaining_ids.remove(removed_id)
        assert values(docs_df, "doc_id") == remaining_ids
    rows_by_id = collect_by_id(docs_df)
    assert (rows_by_id[103].text, rows_by_id[103].n_chars) == (
        f"{unique_prefix}\n",
        len(unique_prefix) + 1,
    )

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert_rows(
        token_counts_df,
        [
            (n, len(library_tokenizer.encode(row.text)) + 1)
            for n, row in rows_by_id.items()
        ],
    )


@pytest.mark.parametrize(("name", "kept"), list(zip(FILTER_STAGES, [2, 8, 13, 15])))
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, long_text, name, kept
):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, None, None, None), *[(20, long_text, "north", "web", 1)] * 2]
    conflicting_columns = (
        "score string, kept string, n_words string, row string, removed string"
    )
    docs_df = make_documents_df(
        spark, [(*row, *"abcde") for row in rows], f"{COLUMNS}, {conflicting_columns}"
    )
    result_df = FILTER_STAGES[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(result_df.select(result_df.columns[5:]), [tuple("abcde")] * kept)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, [], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
