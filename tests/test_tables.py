"""Tests for schema policies, partial rewrites and crash recovery."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lakesmelt.operators.ranking import keep_max_per_key
from lakesmelt.plans.weather.loads import landing_day_table, write_by_landing_hour
from lakesmelt.queries.inputs import read_dataset
from lakesmelt.queries.weather_loads import forecast_table_compaction
from lakesmelt.storage import delete_materialised
from lakesmelt.tables.catalog import list_table_names
from lakesmelt.tables.compaction import compact, get_file_statistics
from lakesmelt.tables.loads import (
    BATCH_COLUMNS,
    append_batch,
    append_load,
    get_load_partitioned_table,
)
from lakesmelt.tables.merge import merge
from lakesmelt.tables.schemas import SchemaMismatchError
from lakesmelt.tables.table import Table, as_read
from lakesmelt.workspace import (
    materialise,
    get_materialised_folder,
    generate_temp_path,
    get_shared_folder,
)
from tests.comparison import assert_same_rows, connect_duckdb
from tests.sessions import with_settings
from tests.stops import stop_at

ROWS = [(1, 1, "a"), (2, 1, "b"), (3, 1, None), (4, 1, "it's c/d")]


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        values, "id bigint, version int, part string"
    )


@pytest.fixture
def table(spark, namespace, rows):
    partitioned_table = Table(spark, f"{namespace}.things", ("part",))
    partitioned_table.replace(rows(ROWS))
    return partitioned_table


def get_input_files(table):
    return set(table.read().inputFiles())


def newest(rows):
    return keep_max_per_key(rows, ["id"], ["version"])


def test_overwrite_matches_columns_by_name_widens_types_and_drops_old_partitions(
    spark, table
):
    table.overwrite(spark.createDataFrame([("z", 7)], "part string, id int"))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("version", "int"),
        ("part", "string"),
    ]
    assert_same_rows(table.read(), [(7, None, "z")])


def test_overwrite_schema_mismatch_reports_columns_and_preserves_rows(spark, table):
    with pytest.raises(SchemaMismatchError) as exc_info:
        table.overwrite(
            spark.createDataFrame([("1", 2, 3)], "id string, version bigint, extra int")
        )
    assert all(column in str(exc_info.value) for column in ("id", "version", "extra"))
    assert_same_rows(table.read(), ROWS)


def test_replace_can_read_from_target_table(table):
    assert table.replace(table.read().drop("version")).row_count == len(ROWS)
    assert_same_rows(table.read(), [(key, part) for key, _, part in ROWS])


@pytest.mark.parametrize("refresh", [Table.replace, Table.overwrite])
def test_failed_refresh_preserves_rows_and_leaves_no_staging_table(
    spark, namespace, table, rows, refresh
):
    failing_df = rows(ROWS).withColumn(
        "version", F.raise_error("failed on purpose").cast("int")
    )
    for df, error_pattern in (
        (failing_df, "failed on purpose"),
        (rows([(5, 1, "x" * 300)]), "TASK_WRITE_FAILED|Mkdirs"),
    ):
        with pytest.raises(Exception, match=error_pattern):
            refresh(table, df)
    with pytest.raises(ZeroDivisionError):
        refresh(table, rows(ROWS[:1]), audit=lambda: 1 / 0)
    assert_same_rows(table.read(), ROWS)
    assert list_table_names(spark, namespace) == ["things"]


def test_failed_initial_load_leaves_no_table_and_can_be_retried(spark, namespace, rows):
    table = Table(spark, f"{namespace}.things")
    with pytest.raises(Exception, match="failed on purpose"):
        table.overwrite(
            rows(ROWS).withColumn(
                "version", F.raise_error("failed on purpose").cast("int")
            )
        )
    assert not table.exists()
    assert table.overwrite(rows(ROWS)).row_count == len(ROWS)


def test_overwrite_keeps_properties_and_partitioning(spark, table, rows):
    table.set_properties({"team": "crm"})
    Table(spark, table.name).overwrite(rows(ROWS[2:]))
    assert (Table.from_catalog(spark, table.name), table.properties()) == (
        table,
        {"team": "crm"},
    )
    assert_same_rows(table.read(), ROWS[2:])


@pytest.mark.parametrize("refresh", [Table.replace, Table.overwrite])
def test_refresh_preserves_external_table_location(
    spark, namespace, rows, tmp_path, refresh
):
    table = Table(spark, f"{namespace}.things", ("part",))
    rows(ROWS).write.partitionBy("part").saveAsTable(
        table.name, path=str(tmp_path / "things")
    )
    refresh(table, rows(ROWS[:2]))
    assert_same_rows(table.read(), ROWS[:2])
    assert_same_rows(spark.read.parquet(str(tmp_path / "things")), ROWS[:2])


def test_drop_partitions_removes_exactly_the_specified_partitions(spark, namespace):
    table = Table(spark, f"{namespace}.grid", ("across", "down"))
    table.replace(
        spark.range(16).selectExpr("id", "id div 4 AS across", "id % 4 AS down")
    )
    dropped_keys = [1, 2, 7, 8, 13, 15]
    table.drop_partitions([(str(key // 4), str(key % 4)) for key in dropped_keys])
    assert_same_rows(
        table.read().select("id"),
        [(key,) for key in range(16) if key not in dropped_keys],
    )


def test_append_batch_replaces_previous_attempt_and_ignores_orphaned_task_files(
    spark, namespace, rows
):
    table = Table(spark, f"{namespace}.batches")
    for batch_id, batch in (
        (0, ROWS),
        (0, ROWS[:1]),
        (1, ROWS[:3]),
        (1, ROWS[1:2]),
        (100, ROWS[2:3]),
    ):
        append_batch(table, rows(batch), batch_id)
    data_file = Path(urlparse(min(get_input_files(table))).path)
    shutil.copytree(
        data_file.parent,
        data_file.parents[1]
        / "_temporary/0/task_0_0000_m_000000"
        / data_file.parent.name,
    )
    for orphaned_file in data_file.parents[1].glob("_temporary/**/*.parquet"):
        orphaned_file.rename(orphaned_file.with_name("part-left-behind.parquet"))
    append_batch(table, rows(ROWS[3:]), 2)
    assert_same_rows(table.read().drop(*BATCH_COLUMNS), ROWS)


def test_compaction_rejects_file_sink_table(spark, namespace, rows, tmp_path):
    rows(ROWS).write.parquet(str(tmp_path / "feed"))
    stream = spark.readStream.schema(rows([]).schema).parquet(str(tmp_path / "feed"))
    writer = stream.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.toTable(f"{namespace}.sunk").awaitTermination()
    with pytest.raises(ValueError, match="its own list of files"):
        compact(Table(spark, f"{namespace}.sunk"))


def test_merge_moves_keys_and_rewrites_only_affected_partitions(spark, table, rows):
    unaffected_files = {path for path in get_input_files(table) if "part=b" in path}
    merge(
        table,
        rows([(3, 2, "a"), (4, 2, "e"), (1, 0, "old")]),
        newest,
        moving_keys=["id"],
    )
    assert_same_rows(table.read(), [(1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (4, 2, "e")])
    assert_same_rows(
        spark.sql(f"SHOW PARTITIONS {table.name}"),
        [("part=a",), ("part=b",), ("part=e",)],
    )
    assert unaffected_files < get_input_files(table)


def test_merge_interrupted_during_partition_swap_loses_no_data(table, rows):
    with stop_at("_swap", "things"):
        merge(table, rows([(5, 1, "a")]), newest)
    table.drop_partitions([("a",)])
    merge(table, rows([(6, 1, "b")]), newest)
    assert_same_rows(table.read(), [*ROWS, (5, 1, "a"), (6, 1, "b")])
    assert table.properties() == {}


def test_recovering_interrupted_rewrite_preserves_later_append(table, rows):
    with stop_at("_swap", "things"):
        merge(table, rows([(5, 1, "a")]), newest)
    table.append(rows([(6, 1, "a")]))
    table.recover()
    assert_same_rows(table.read(), [*ROWS, (5, 1, "a"), (6, 1, "a")])


def test_overwrite_partitions_rejects_mismatched_partition_columns(spark, table, rows):
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, table.name, ("id",)).overwrite_partitions(
            rows([(9, 1, "a")]), [("9",)]
        )
    assert_same_rows(table.read(), ROWS)


def test_append_load_is_idempotent_and_preserves_existing_files(spark, namespace, rows):
    table = get_load_partitioned_table(spark, f"{namespace}.loads")
    assert append_load(table, rows(ROWS[:1]), 1)
    initial_files = get_input_files(table)
    assert append_load(table, rows(ROWS[1:2]), 10)
    assert not append_load(table, rows(ROWS), 10)
    append_load(table, rows([]), 11)
    assert_same_rows(table.read(), [(*ROWS[0], 1), (*ROWS[1], 10)])
    assert initial_files < get_input_files(table)


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_compaction_preserves_all_rows_after_crash(spark, namespace, partition_by):
    df = spark.range(3000, numPartitions=6).selectExpr(
        "id % 700 AS id", "nullif(id % 3, 0) AS part"
    )
    Table(spark, f"{namespace}.small", partition_by).replace(df, as_read)
    table = Table.from_catalog(spark, f"{namespace}.small")
    with stop_at("_swap", "small"):
        compact(table)
    table.drop_partitions([("1",)])
    compact(table)
    assert_same_rows(table.read(), df)
    assert get_file_statistics(table).agg(F.max("files")).first()[0] == 1
    assert compact(table) == []


def test_compaction_distributes_rows_evenly_regardless_of_input_splits(
    spark, namespace
):
    table = Table(spark, f"{namespace}.small", ("part",))
    df = spark.range(9000, numPartitions=6).selectExpr("id", "'a' AS part")
    table.replace(df, as_read)
    with with_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        compact(table, get_file_statistics(table).first().bytes // 3 + 1)
    assert_same_rows(spark.table(table.name), df)
    assert_same_rows(
        table.read().groupBy("_metadata.file_path").count().select("count"),
        [(3000,)] * 3,
    )


def test_forecast_table_compaction(spark, data_dir):
    result_df = forecast_table_compaction(spark, data_dir)
    expected = (
        connect_duckdb(data_dir)
        .sql(
            """SELECT landed_at::DATE, count(*), count(*) FILTER (isfinite(forecast_value)),
                  count(DISTINCT source_file), 1, count(DISTINCT hour(landed_at))
           FROM raw_forecasts GROUP BY ALL"""
        )
        .fetchall()
    )
    assert_same_rows(result_df.drop("files_before"), [row[:-1] for row in expected])
    files_before = dict(result_df.select("landing_day", "files_before").collect())
    assert all(files_before[day] >= hour_count for day, *_, hour_count in expected)


def test_each_hourly_file_contains_single_landing_hour(spark, small_dir, namespace):
    table = landing_day_table(spark, f"{namespace}.hourly")
    write_by_landing_hour(
        table, read_dataset(spark, small_dir, "raw_forecasts").repartition(3)
    )
    file_hours_df = (
        table.read().selectExpr("_metadata.file_path", "hour(landed_at)").distinct()
    )
    assert file_hours_df.count() == len(get_input_files(table))


def test_hourly_file_count_is_independent_of_input_partitioning(spark, namespace):
    table = landing_day_table(spark, f"{namespace}.hourly")
    feed = spark.range(100, numPartitions=5).selectExpr(
        "id", "TIMESTAMP_NTZ '2026-03-28 10:00:00' AS landed_at"
    )
    write_by_landing_hour(table, feed)
    assert len(get_input_files(table)) == 1


def test_only_materialised_dataframes_can_be_deleted(spark, rows):
    materialised_df = materialise(rows(ROWS), "test")
    with pytest.raises(KeyError):
        delete_materialised(
            spark.read.parquet(get_materialised_folder(materialised_df))
        )
    assert_same_rows(materialised_df, ROWS)
    delete_materialised(materialised_df)
    assert not Path(get_materialised_folder(materialised_df)).exists()


def test_temp_paths_are_under_checkpoint_dir(spark):
    assert generate_temp_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
