import json
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from clickrefine.cli import main
from clickrefine.settings import Installation
from clickrefine.sources.marks import WatermarkStore
from tests.builders import HEADER, at, event, raw_arrow, record, values


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_csv_to_silver_end_to_end(spark, run, tmp_path):
    csv_path = tmp_path / "events.csv"
    config_path = tmp_path / "site.toml"
    csv_path.write_text(
        "\n".join([HEADER, *(record(1, at(hours=hour)) for hour in (1, 2, 3, 0))])
    )
    config_path.write_text(
        f"raw.path = '{tmp_path}/raw_events.parquet'\n"
        f"silver.path = '{tmp_path}/silver'\n"
        f"load.state_dir = '{tmp_path}/state'"
    )
    config_args = ("--config", config_path)

    assert (
        run("load-csv", *config_args, csv_path, "--limit", "1/2")["rows_written"] == 2
    )
    assert run("full", *config_args)["write_mode"] == "replace_entire_table"
    run("load-csv", *config_args, csv_path, "--offset", 2, "--append")
    with patch.object(
        WatermarkStore, "save", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        run("incremental", *config_args)
    assert run("incremental", *config_args)["rows_written"] == 1
    assert run("counts", *config_args) == {
        "source_rows": 4,
        "target_rows": 3,
        "difference": 1,
    }
    assert run("backfill", *config_args, "--days", 7) == {"rows_added": 1}
    assert len(run("compact", *config_args)["unused_folders"]) == 4
    assert [
        (entry["status"], entry["error"])
        for entry in run("history", *config_args, "--last", 2)
    ] == [
        ("success", None),
        ("failed", "OSError: made-up failure"),
    ]
    run("reset", *config_args)
    assert run("counts", *config_args) == {
        "source_rows": 0,
        "target_rows": 0,
        "difference": 0,
    }

    run("load-csv", *config_args, csv_path, "--limit", 3)
    run("report", "session_counts", tmp_path, tmp_path / "sessions")
    assert spark.read.parquet(str(tmp_path / "sessions")).collect() == [
        ("s1", 3, False)
    ]


def test_load_number_watermark_picks_up_salvaged_late_record(run, tmp_path):
    on_time_csv, late_csv, config_path = (
        tmp_path / name for name in ("punctual.csv", "late.csv", "site.toml")
    )
    on_time_csv.write_text("\n".join([HEADER, record(1)]))
    late_csv.write_text(
        "\n".join([HEADER, record(2, at(days=-9)), record("made-up fault")])
    )
    config_path.write_text(
        f"raw = {{ path = '{tmp_path}/raw', extra_columns = 'load_no int' }}\n"
        f"silver = {{ path = '{tmp_path}/silver' }}\n"
        f"load = {{ state_dir = '{tmp_path}/state', mark_expression = 'load_no' }}"
    )
    config_args = ("--config", config_path)

    run("load-csv", *config_args, on_time_csv, "--load-no", 1)
    run("incremental", *config_args)
    with pytest.raises(ValueError, match="load number"):
        run("salvage-csv", *config_args, late_csv)
    assert (
        run("salvage-csv", *config_args, late_csv, "--load-no", 2)["rows_quarantined"]
        == 1
    )
    assert run("incremental", *config_args)["rows_written"] == 1


def test_lenient_csv_load_with_lookback_erasure_and_expiry(spark, run, tmp_path):
    on_time_csv, late_csv, config_path = (
        tmp_path / name for name in ("punctual.csv", "late.csv", "site.toml")
    )
    on_time_csv.write_text("\n".join([HEADER, record(1)]))
    late_csv.write_text(
        'event_time,event_type,product_id,brand\n2024-03-03,view,2,"two\nlines"'
    )
    config_path.write_text(
        f"raw.path = '{tmp_path}/raw'\nsilver.path = '{tmp_path}/silver'\nload.state_dir = '{tmp_path}/state'"
    )
    spark.range(7, 8).toDF("user_id").write.parquet(str(tmp_path / "requests"))
    config_args = ("--config", config_path)

    for csv_path in (on_time_csv, late_csv):
        run(
            "load-csv",
            *config_args,
            csv_path,
            "--append",
            "--multiline",
            "--dates-alone",
        )
        assert (
            run("incremental", *config_args, "--lookback-hours", 48)["rows_written"]
            == 1
        )
    assert run("erase", *config_args, tmp_path / "requests")["silver_rows"] == 1
    run("expire", *config_args, "2024-03-04")
    assert run("counts", *config_args) == {
        "source_rows": 1,
        "target_rows": 0,
        "difference": 1,
    }
    assert values(
        Installation.from_file(spark, str(config_path)).summary.read(), "product_id"
    ) == [2]


def test_cutoff_option_applies_only_to_models(spark, run, shop_dir, tmp_path):
    run(
        "report",
        "demand_forecast",
        shop_dir,
        tmp_path / "forecast",
        "--cutoff",
        "2024-04-01",
    )
    assert values(spark.read.parquet(str(tmp_path / "forecast")), "event_date")[
        0
    ] == date(2024, 4, 1)
    with pytest.raises(SystemExit, match="takes no cutoff"):
        run(
            "report",
            "top_products",
            shop_dir,
            tmp_path / "top",
            "--cutoff",
            "2024-04-01",
        )


def test_database_secrets_are_read_from_env_and_hidden_from_repr(
    spark, tmp_path, monkeypatch
):
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        "raw = { url = 'jdbc:derby:memory:shop', table = 'events', extra_columns = 'load_no int' }\n"
        "silver = { url = 'jdbc:derby:memory:shop', table = 'silver', secrets.password = 'SILVER_PASSWORD' }\n"
        "load = { state_dir = 'state', mark_expression = 'load_no' }"
    )
    with pytest.raises(ValueError, match="SILVER_PASSWORD"):
        Installation.from_file(spark, str(config_path))
    # Dummy password used only in this test.
    monkeypatch.setenv("SILVER_PASSWORD", "not-a-real-password")
    installation = Installation.from_file(spark, str(config_path))
    assert (
        installation.raw.schema.names[-1] == installation.mark_expression == "load_no"
    )
    assert installation.silver.database.properties["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(installation)


def test_stream_processes_backlog_in_bounded_batches_and_resumes(spark, run, tmp_path):
    input_dir = tmp_path / "arrivals"
    job_dir = tmp_path / "job"
    input_dir.mkdir()
    for index in range(3):
        pq.write_table(
            raw_arrow([event(product_id=index), event(product_id=9)]),
            input_dir / f"{index}.parquet",
        )
    run("stream", "dedupe", input_dir, job_dir, "--max-files", 2)
    run("stream", "dedupe", input_dir, job_dir, "--output", tmp_path / "result")
    assert sorted(path.name for path in job_dir.glob("checkpoint/commits/[0-9]*")) == [
        "0",
        "1",
    ]
    assert values(spark.read.parquet(str(tmp_path / "result")), "product_id") == [
        0,
        1,
        2,
        9,
    ]


@pytest.mark.parametrize("name", ["silver_load"])
def test_streaming_load_rejects_max_files_to_avoid_splitting_a_load(
    run, tmp_path, name
):
    with pytest.raises(ValueError, match="micro-batch"):
        run("stream", name, tmp_path, tmp_path / "job", "--max-files", 2)
