"""End-to-end tests for the CLI commands, using small synthetic files."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakesmelt.cli import main
from tests.comparison import collect_rows
from tests.raw_zone import FEED, write_raw_zone

CUSTOMER_HEADER = "id,name,email,age,country,revenue,signup_date"


def run(*args):
    main([str(arg) for arg in args])


def test_import_preview_and_inventory(spark, tmp_path, namespace, capsys):
    (tmp_path / "rows.csv").write_text("code,n\n007,1\n")
    run(
        "import",
        tmp_path / "rows.csv",
        "--table",
        f"{namespace}.rows",
        "--type",
        "code=string",
    )
    assert collect_rows(spark.table(f"{namespace}.rows")["code", "n"]) == [("007", 1)]
    run("preview", "--table", f"{namespace}.rows")
    run("inventory", "--prefix", namespace)
    stdout = capsys.readouterr().out
    assert "|007" in stdout
    assert "code,n,_ingested_at,_source_file" in stdout


def test_import_accepts_reader_options_and_null_markers(spark, tmp_path, namespace):
    (tmp_path / "rows.csv").write_text(
        "# exported today\ncountry,name\nNA,'Oake, Tam'\n - ,Ona\n"
    )
    options = ("--missing", "-", "--comment", "#", "--quote", "'", "--trim")
    run("import", tmp_path / "rows.csv", "--table", f"{namespace}.rows", *options)
    assert collect_rows(spark.table(f"{namespace}.rows")["country", "name"]) == [
        ("NA", "Oake, Tam"),
        (None, "Ona"),
    ]


def test_customer_commands(spark, tmp_path, namespace):
    export_path = tmp_path / "customers.csv"
    export_path.write_text(f"{CUSTOMER_HEADER}\n1,Ona,ona@x.test,30,CH,5,2023-01-15\n")
    common_args = ("--namespace", namespace, "--topic", tmp_path / "topic")
    run(
        "customers",
        export_path,
        *common_args,
        "--run-id",
        "nightly",
        "--logical-date",
        "2026-03-01T01:00+01:00",
    )
    run("consume", *common_args, "--progress", tmp_path / "progress")
    events_df = spark.table(f"{namespace}.topic_events").selectExpr(
        "run_id", "string(logical_date)", "gold_table"
    )
    assert collect_rows(events_df) == [
        ("nightly", "2026-03-01 00:00:00", f"{namespace}.gold_customer_summary")
    ]

    updates = tmp_path / "updates.csv"
    updates.write_text(
        f"update_seq,{CUSTOMER_HEADER},exported_at\n1,1,Ona,ona@x.test,30,DE,7,,2026-03-02 06:00:00\n"
    )
    run("updates", updates, "--namespace", namespace)
    assert collect_rows(
        spark.table(f"{namespace}.gold_customer_summary")["country", "total_revenue"]
    ) == [("DE", 7.0)]


def test_tables_persist_across_processes(tmp_path):
    export = tmp_path / "export.csv"
    updates = tmp_path / "updates.csv"
    warehouse = tmp_path / "ware house"
    export.write_text(
        f"{CUSTOMER_HEADER}\n1,Ona,ona@x.test,30,CH,5,2023-01-15\n2,Tam,tam@x.test,,US,6,2024-01-15\n"
    )
    updates.write_text(
        f"update_seq,{CUSTOMER_HEADER},exported_at\n1,1,Ona,ona@x.test,30,DE,7,,2026-03-02 06:00:00\n"
    )

    def run_and_read_countries(*args):
        settings = [
            "--conf",
            f"spark.sql.warehouse.dir={warehouse}",
            "--conf",
            f"spark.checkpoint.dir={tmp_path}/work",
        ]
        command = [
            sys.executable,
            "-m",
            "lakesmelt",
            *settings,
            *args,
            "--namespace",
            "crm",
        ]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
        return sorted(
            pq.read_table(warehouse / "crm.db" / "gold_customer_summary")[
                "country"
            ].to_pylist()
        )

    refresh_args = ("customers", export, "--topic", tmp_path / "topic", "--run-id")
    assert run_and_read_countries(*refresh_args, "first") == ["CH", "US"]
    assert run_and_read_countries("updates", updates) == ["DE", "US"]
    assert run_and_read_countries(*refresh_args, "second") == ["CH", "US"]


def test_weather_commands(spark, tmp_path, namespace):
    raw_dir = write_raw_zone(tmp_path / "raw")
    run(
        "weather",
        raw_dir,
        "--namespace",
        namespace,
        "--topic",
        tmp_path / "topic",
        "--run-id",
        "nightly",
    )
    run("points", f"{raw_dir}/points.csv", "--namespace", namespace)
    run("forecasts", raw_dir, "--namespace", namespace, "--parameter", "temp_h")
    feed_args = ("--file-prefix", FEED.prefix, "--issue-time", FEED.issue_time)
    run(
        "fetch",
        raw_dir,
        "--table",
        f"{namespace}.fetched",
        "--day",
        "2026-03-29",
        *feed_args,
    )
    run("compact", "--table", f"{namespace}.fetched")
    run(
        "sync",
        raw_dir,
        "--table",
        f"{namespace}.synced",
        "--progress",
        tmp_path / "progress",
    )
    assert [
        spark.table(f"{namespace}.{name}").count()
        for name in ("forecast_gold", "fetched", "synced")
    ] == [3, 1, 4]


def test_parameter_tables_are_built_and_published(spark, tmp_path, namespace):
    raw_dir = write_raw_zone(tmp_path / "raw")
    run(
        "parameters",
        f"{raw_dir}/20260329",
        "--namespace",
        namespace,
        "--catalogue",
        f"{raw_dir}/parameters.csv",
    )
    run("publish", "--namespace", namespace, "--target", f"{namespace}_copy")
    assert collect_rows(
        spark.table(f"{namespace}_copy.silver_temp_h").select("temp_h")
    ) == [(3.0,)]


def test_queries_are_listed_and_run(spark, small_dir, tmp_path, capsys):
    run("queries")
    assert "order_total: " in capsys.readouterr().out
    run("query", "order_total", small_dir, "--output", tmp_path / "totals")
    assert "total_text" in spark.read.parquet(str(tmp_path / "totals")).columns
    with pytest.raises(SystemExit):
        run("query", "no_such_query", small_dir)
