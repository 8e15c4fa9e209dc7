import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import MagicMock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clickrefine.plans.maintenance import _sorted_run_boundaries, compact, layout_report
from clickrefine.schema import ARRIVAL_SCHEMA, SILVER_SCHEMA
from clickrefine.scratch import (
    get_checkpoint_dir,
    stage,
    stage_with_cleanup,
    temporary_stages,
)
from clickrefine.sources import keyed, tables
from clickrefine.sources.cursor import Mark
from clickrefine.sources.keyed import KeyedTable
from clickrefine.sources.marks import WatermarkStore
from clickrefine.sources.tables import (
    ParquetTable,
    RowCountMismatch,
    publish,
    raw_table,
    silver_table,
)
from tests.builders import at, event, make_df, make_raw_df, make_silver_df, values
from tests.comparison import assert_rows, explain_plan


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path / "a table"), spark.range(1).schema.toNullable()
    )


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().collect() == []


def test_empty_write_creates_readable_table(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    assert silver.replace(make_silver_df(spark, [])) == 0
    assert silver.exists()
    assert silver.count() == 0
    assert silver.append(make_silver_df(spark, [event()])) == silver.count() == 1


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made-up failure'), id) AS id"
            )
        )
    with pytest.raises(RowCountMismatch):
        table.replace(spark.range(5), expected_rows=4)
    assert values(table.read(), "id") == [0, 1, 2]


def test_replace_preserves_reader_snapshots_and_unrelated_files(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    old_dirs = table.folders()
    Path(table.path, "notes.txt").write_text("kept")
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])
    assert table.unused_folders() == old_dirs
    assert Path(table.path, "notes.txt").read_text() == "kept"


def test_retried_batch_replaces_previous_attempt(spark, table):
    table.append(spark.range(1), "first")
    table.append(spark.range(1, 2), "odd/label. 100%")
    table.append(spark.range(1, 3), "odd/label. 100%")
    assert values(table.read(), "id") == [0, 1, 2]


def test_write_lists_only_last_page_of_commit_history(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MARKERS_PER_PAGE", 2)
    for batch_id in range(5):
        table.append(spark.range(batch_id, batch_id + 1), f"_{batch_id}")
    assert [marker.batch for marker in table.history(since=2)] == ["_2", "_3", "_4"]
    with patch.object(
        ParquetTable, "_markers", autospec=True, side_effect=ParquetTable._markers
    ) as markers_spy:
        assert [table.has_batch(label) for label in ("_0", "_4", "_5")] == [
            True,
            True,
            False,
        ]
        table.append(spark.range(9, 10), "_0")
    assert {call.args[1] for call in markers_spy.call_args_list} == {2}
    assert values(table.read(), "id") == [1, 2, 3, 4, 9]


def test_publish_replaces_previous_version(spark, tmp_path):
    publish(spark.range(5), "figures", str(tmp_path))
    assert values(publish(spark.range(2), "figures", str(tmp_path)), "id") == [0, 1]


def test_read_above_time_watermark_prunes_older_date_partitions(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path))
    times = [None, at(days=-1), at(), at(microseconds=1), at(days=1)]
    raw.replace(make_raw_df(spark, [event("view", time) for time in times]))
    new_df = raw.read_above(Mark(value=str(at())))
    assert values(new_df, "event_time") == times[3:]
    assert any(
        "PartitionFilters" in line and ">= 2024-03-04" in line
        for line in explain_plan(new_df).splitlines()
    )


def test_read_above_load_watermark_prunes_earlier_load_partitions(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path), ARRIVAL_SCHEMA)
    for load_no in (1, 2):
        raw.append(make_raw_df(spark, [event(load_no=load_no)]))
    new_df = raw.read_above(Mark(expression="load_no", value="1"))
    assert values(new_df, "load_no") == [2]
    assert any(
        "PartitionFilters" in line and "> 1" in line
        for line in explain_plan(new_df).splitlines()
    )


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    raw = raw_table(spark, str(tmp_path))
    raw.append(
        make_raw_df(spark, [event("view", time) for time in (None, at(), at(days=1))]),
        "first",
    )
    untouched_files = raw.read_partitions([at(days=1).date()]).inputFiles()
    raw.replace_partitions([None, at().date()], make_raw_df(spark, [event("cart")]))
    assert_rows(
        raw.read().select("event_time", "event_type"),
        [(at(), "cart"), (at(days=1), "view")],
    )
    assert set(untouched_files) < set(raw.read().inputFiles())
    assert len(raw.unused_folders()) == 2
    with pytest.raises(RuntimeError, match="rewrite"):
        raw.append(make_raw_df(spark, []), "first")


def test_silver_files_are_sorted_by_time_then_product(spark, tmp_path):
    events = [event("view", at(hours=-5 * (n % 11)), product_id=-n) for n in range(99)]
    silver_table(spark, str(tmp_path)).replace(make_silver_df(spark, events))
    files = [
        pq.ParquetFile(file).read(["event_time", "product_id"])
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert len(files) == 3
    assert all(
        rows == rows.sort_by([("event_time", "ascending"), ("product_id", "ascending")])
        for rows in files
    )


def test_compaction_sorts_and_merges_files_and_preserves_rows(spark, tmp_path):
    descending_df = make_silver_df(
        spark, [event("view", at(minutes=-n)) for n in range(4)]
    ).coalesce(1)
    for _ in range(3):
        ParquetTable(spark, str(tmp_path), SILVER_SCHEMA).append(descending_df)
    silver = silver_table(spark, str(tmp_path))
    metric_columns = ("row_count", "out_of_order", "file_count")
    assert_rows(layout_report(silver).select(*metric_columns), [(12, 9, 3)])
    compact(silver)
    assert_rows(layout_report(silver).select(*metric_columns), [(12, 0, 1)])
    assert_rows(silver.read(), descending_df.collect() * 3)


def test_keyed_table_inserts_updates_deletes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_AFTER", 3)
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: None, 3: "c"}, {1: "A"}, {2: "B", 3: None}]
    ):
        table.upsert(
            make_df(spark, schema, changes.items()),
            str(batch_id),
            delete_where=F.isnull("value"),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
    assert table.has_batch("0")


def test_single_key_batch_reads_and_compacts_only_its_shard(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, total bigint", ["id"])
    table.upsert(spark.range(500).withColumn("total", F.lit(1)))
    initial_files = set(table.read().inputFiles())
    for _ in range(20):
        table.accumulate(spark.range(1).withColumn("total", F.lit(1)), {"total": F.sum})
    matched_df = table.read_matching(stage(spark.range(1)), ["id"])
    assert_rows(matched_df, [(0, 21)])
    shard_files = [Path(file) for file in matched_df.inputFiles() if "shard=" in file]
    assert len({file.parent.name for file in shard_files}) == 1
    assert len(shard_files) < keyed.FOLD_AFTER
    assert len(initial_files - set(table.read().inputFiles())) == 1


def test_saved_watermarks_override_inherited_watermarks(spark, tmp_path):
    schema = "hwm_name string, hwm_expression string, hwm_value timestamp_ntz, batch_id bigint"
    rewound_df = make_df(
        spark,
        schema,
        [("a/b", "event_time", at(days=9), 1), ("a/b", "event_time", at(), 2)],
    )
    store = WatermarkStore(spark, str(tmp_path), rewound_df)
    assert store.get("other") is None
    assert store.get("a/b") == Mark("a/b", "event_time", str(at()), 2)

    new_watermark = store.get("a/b").moved_to(str(at(days=1)))
    store.save(new_watermark)
    assert (
        store.get("a/b")
        == WatermarkStore(spark, str(tmp_path)).get("a/b")
        == new_watermark
    )
    assert_rows(store.history(), [("a/b", "event_time", new_watermark.value, 3)])
    with pytest.raises(FileExistsError):
        store.save(new_watermark)


def test_stage_writes_to_checkpoint_dir_and_reports_metrics(spark):
    staged = stage(
        make_df(spark, "text string", [["x" * 1000], [None]]), filled=F.count("text")
    )
    assert (staged.row_count, staged.measures) == (2, {"filled": 1})
    assert 1000 < staged.size_bytes < 1100
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged.rows.inputFiles()
    )


def test_temporary_stages_removes_only_data_staged_in_scope(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    outer_stage = stage(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with temporary_stages():
        assert stage(outer_stage.rows).rows.count() == 3
        assert set(checkpoint_dir.iterdir()) > initial_paths
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_stage_with_cleanup_keeps_only_final_result(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with temporary_stages():
        assert stage_with_cleanup(lambda: stage(spark.range(3)).rows).rows.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = MagicMock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_layout_report_shuffles_only_boundary_rows_of_sorted_file(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    silver.replace(
        make_silver_df(
            spark,
            [event("view", at(seconds=n // 2), product_id=n % 3) for n in range(500)],
        )
    )
    assert_rows(
        _sorted_run_boundaries(silver.read_located()).select("row_index", "rows"),
        [(0, 499), (499, 1)],
    )


def test_layout_report_counts_out_of_order_rows_within_and_across_arrow_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(7)
    keys = [
        (at(seconds=n // 4 - (rng.random() < 0.1)), rng.choice([n, n, 0]))
        for n in range(300)
    ]
    table = ParquetTable(spark, str(tmp_path), SILVER_SCHEMA)
    table.append(
        make_silver_df(
            spark, [event("view", time, product_id=product) for time, product in keys]
        ).coalesce(1)
    )
    out_of_order_count = sum(current < previous for previous, current in pairwise(keys))
    assert_rows(
        layout_report(table),
        [(at().date(), 300, min(keys)[0], max(keys)[0], out_of_order_count, 1)],
    )


def test_range_partition_count_scales_with_data_size(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 50_000)
    configure("spark.sql.shuffle.partitions", 2)
    silver = silver_table(spark, str(tmp_path))
    silver.replace(
        make_silver_df(spark, [event("view", at(seconds=n)) for n in range(5000)])
    )
    assert (
        max(values(silver.read_located().groupBy("file_path").count(), "count")) < 1000
    )
