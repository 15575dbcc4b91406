"""Tests for catalog plugin writes and namespace publishing. Spark ships no plugin, so ``writeTo`` is mocked."""

from unittest.mock import MagicMock

import pytest

from lakesmelt.tables.catalog import SESSION_CATALOG, create_temp_namespace
from lakesmelt.tables.publishing import CopyMismatchError, publish_namespace
from lakesmelt.tables.table import Table
from lakesmelt.tables.writers import ParquetWriter, PluginWriter
from tests.comparison import assert_same_rows
from tests.sessions import with_settings


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("lake.crm.customers", PluginWriter),
        ("lake.customers", PluginWriter),
        ("spark_catalog.lake.customers", ParquetWriter),
        ("crm.customers", ParquetWriter),
        ("lake", ParquetWriter),
    ],
)
def test_selects_writer_from_catalog_in_table_name(spark, name, kind):
    with with_settings(spark, {"spark.sql.catalog.lake": "example.Catalog"}):
        assert isinstance(Table(spark, name)._writer(), kind)


def test_each_plugin_write_calls_write_to_once(spark):
    def record_writer_calls(method, *args):
        mock_df = MagicMock()
        getattr(PluginWriter(spark, "lake.crm.customers", ("country",)), method)(
            mock_df, *args
        )
        mock_df.writeTo.assert_called_once_with("lake.crm.customers")
        return [name.rpartition(".")[2] for name, *_ in mock_df.mock_calls[1:]]

    assert record_writer_calls("replace", {"owner.team": "crm"}, None) == [
        "partitionedBy",
        "tableProperty",
        "createOrReplace",
    ]
    assert record_writer_calls("overwrite", None) == ["overwrite"]
    assert record_writer_calls("append") == ["append"]
    assert record_writer_calls("overwrite_partitions") == ["overwritePartitions"]


def test_failed_audit_prevents_plugin_write(spark):
    mock_df = MagicMock()
    with pytest.raises(ValueError, match="refused"):
        PluginWriter(spark, "lake.crm.customers", ()).replace(
            mock_df, {}, MagicMock(side_effect=ValueError("refused"))
        )
    mock_df.writeTo.assert_not_called()


def test_publish_is_idempotent_and_fails_on_row_count_mismatch(
    spark, namespace, monkeypatch
):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None)], "id bigint, part string"
    )
    source = Table(spark, f"{namespace}.things", ("part",))
    source.replace(df, properties={"team": "crm", "lakesmelt.run_id": "one"})
    source_files = source.read().inputFiles()
    target = create_temp_namespace(spark, "copy")
    for _ in range(2):
        (report,) = publish_namespace(spark, namespace, SESSION_CATALOG, target)
    published = Table.from_catalog(spark, report.name)
    assert (published.partition_by, published.properties()) == (
        ("part",),
        {"team": "crm"},
    )
    assert_same_rows(published.read(), df)
    assert sorted(source.read().inputFiles()) == sorted(source_files)

    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df, *_, **__: original_replace(table, df.distinct()),
    )
    with pytest.raises(CopyMismatchError, match="2 rows"):
        publish_namespace(spark, namespace, SESSION_CATALOG, target)
