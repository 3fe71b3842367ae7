"""Tests for lakehouse tables, the catalog and scratch space."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest

from tests.builders import utc_timestamp, physical_plan
from tests.comparison import assert_rows_equal
from tierhouse import Lakehouse, Run
from tierhouse.operators.layout import write_bucketed
from tierhouse.session import CHECKPOINT_DIR, new_scratch_path
from tierhouse.sources import catalog, files
from tierhouse.sources.frames import create_local_dataframe


def test_source_names_are_sanitized():
    assert catalog.to_storage_name("dbo.sales") == "dbo_sales"
    assert catalog.to_storage_name("[dbo].[sales]") == "dbo___sales"
    with pytest.raises(ValueError, match="no letter"):
        catalog.to_storage_name("../")


def test_run_defaults_to_application_id_and_requires_time_zone(spark):
    assert Run.start(spark, "").batch_id == spark.sparkContext.applicationId
    assert (
        str(Run("1", datetime.fromisoformat("2024-01-01T23:00-05:00")).today)
        == "2024-01-02"
    )
    with pytest.raises(ValueError, match="time zone"):
        Run("1", datetime.fromisoformat("2024-01-01"))
    with pytest.raises(ValueError, match="batch id"):
        Run("", utc_timestamp("2024-01-01"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_scratch_path_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs://shared/"}, sparkContext=context
    )
    assert new_scratch_path(stub_session, "step").startswith("hdfs://shared/step-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_snapshot_is_invisible_until_published_and_can_change_schema(spark, lake):
    table = lake.gold("numbers")
    assert not table.exists()
    table.replace(spark.range(2), "first")
    staged = table.stage(table.read().selectExpr("string(id + 10) AS text"), "run/2-b")
    assert_rows_equal(spark.table(table.name), [(0,), (1,)])
    assert table.is_at("first")

    table.publish(staged)
    assert table.is_at("run/2-b")
    assert_rows_equal(table.read(), [("10",), ("11",)])
    assert_rows_equal(spark.table(table.name).select("text"), [("10",), ("11",)])


def test_only_superseded_snapshots_past_retention_expire(spark, lake):
    table = lake.gold("numbers")
    now = datetime.now(UTC)
    old_snapshot = table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert table.expired(now) == []
    assert table.expired(now + timedelta(days=8)) == [
        f"{table.path}/{old_snapshot.folder}"
    ]


def test_tables_missing_from_catalog_are_read_from_files(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "a lake's root"), "first_session")
    batch_ids = ["007", "2024-01-01T10:00:00Z", "a/b=c é"]
    df = create_local_dataframe(spark, enumerate(batch_ids), "n int, _batch_id string")
    lake.bronze("dbo.t").replace_partitions(df)
    assert_rows_equal(spark.table("first_session_bronze.dbo_t"), df)
    assert_rows_equal(
        replace(lake, namespace="second_session").bronze("dbo.t").read(), df
    )


def test_empty_batch_id_round_trips_and_supports_partition_pruning(spark, lake):
    table = lake.bronze("dbo.t")
    table.replace_partitions(
        create_local_dataframe(spark, [(1, ""), (2, "b")], "n int, _batch_id string")
    )
    empty_id_df = table.read().where("_batch_id = ''")
    assert_rows_equal(empty_id_df, [(1, "")])
    assert "PartitionFilters: [(coalesce(_batch_id" in physical_plan(empty_id_df)


def test_lakehouses_with_same_namespace_keep_separate_schemas(spark, lake, tmp_path):
    other_lake = replace(lake, root=str(tmp_path))
    lake.run_log().append(spark.range(1))
    other_lake.run_log().append(spark.range(1).selectExpr("'text' AS id"))
    assert_rows_equal(lake.run_log().read(), [(0,)])
    assert_rows_equal(other_lake.run_log().read(), [("text",)])


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, lake):
    table = lake.bronze("dbo.t")
    table.replace_partitions(spark.sql("SELECT 1 AS n, '1' AS _batch_id"))
    table.replace_partitions(spark.sql("SELECT 2 AS n, 'x' AS extra, '2' AS _batch_id"))
    assert_rows_equal(
        spark.table(table.name).select("n", "extra"), [(1, None), (2, "x")]
    )
    with pytest.raises(ValueError, match="stores n as int"):
        table.replace_partitions(spark.sql("SELECT 'three' AS n, '3' AS _batch_id"))


def test_managed_table_is_never_overwritten(spark, lake):
    table = lake.gold("precious")
    catalog.ensure_database(spark, table.name, table.path)
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        write_bucketed(spark.range(1), lake.folder_table("gold", "precious"), "id", 2)
    assert spark.table(table.name).count() == 3


def test_database_location_is_under_lakehouse_root(spark, lake):
    table = lake.gold("numbers")
    table.replace(spark.range(1))
    database = spark.catalog.getDatabase(table.name.partition(".")[0])
    assert database.locationUri == files.qualify_path(
        spark, f"{lake.root}/gold/_database"
    )
