"""Tests for warehouse tables, scratch directories and database tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import create_scratch_folder, scratch_scope, written
from nightledger.sources.warehouse import GOLD, SILVER, Table, Warehouse
from tests.support import collect_sorted

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_failing_df(spark):
    """Return a DataFrame that raises on its last row, so other tasks have already written their output."""
    return spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("broken"))
        .alias("id")
    )


def test_layer_name_is_trimmed_and_defaults_to_public(spark, warehouse):
    warehouse.materialize(spark.range(1), "first", " gold ")
    warehouse.materialize(spark.range(2), "second")
    assert list(warehouse.tables()) == [("gold", "first"), ("public", "second")]


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, warehouse):
    original_df = warehouse.materialize(spark.range(2), "numbers", SILVER)
    updated_df = warehouse.materialize(
        original_df.selectExpr("id + 5 AS other"), "numbers", SILVER
    )
    assert (collect_sorted(original_df), collect_sorted(updated_df)) == (
        [(0,), (1,)],
        [(5,), (6,)],
    )


def test_failed_table_write_leaves_layer_unchanged(spark, warehouse):
    warehouse.replace_tables(GOLD, {"first": spark.range(1), "second": spark.range(2)})
    with pytest.raises(PySparkException, match="broken"):
        warehouse.replace_tables(
            GOLD, {"first": spark.range(9), "second": make_failing_df(spark)}
        )
    assert [
        warehouse.read_layer(GOLD, name).count() for name in ("first", "second")
    ] == [1, 2]


def test_crash_between_table_commits_leaves_layer_unchanged(
    spark, warehouse, monkeypatch
):
    def get_row_counts():
        return [
            warehouse.read_layer(GOLD, name).count() for name in ("first", "second")
        ]

    def publish_first_only(table, *args, original_publish=Table.publish, **kwargs):
        if table.location.path.endswith("second"):
            raise OSError("lost the machine")
        original_publish(table, *args, **kwargs)

    warehouse.replace_tables(GOLD, {"first": spark.range(1), "second": spark.range(2)})
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(Table, "publish", publish_first_only)
        warehouse.replace_tables(
            GOLD, {"first": spark.range(3), "second": spark.range(4)}
        )
    warehouse.vacuum(spared=0)
    assert get_row_counts() == [1, 2]
    warehouse.replace_tables(GOLD, {"first": spark.range(5), "second": spark.range(6)})
    assert get_row_counts() == [5, 6]


def test_views_are_namespaced_by_layer_and_reflect_later_writes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's [here]"))
    schema = "month date, id bigint"
    warehouse.materialize(spark.range(1), "numbers", GOLD)
    silver_table = warehouse.table(SILVER, "numbers")
    silver_table.replace(create_local_dataframe(spark, [], schema), "month")
    new_session = spark.newSession()
    Warehouse(new_session, warehouse.root.path).register_views()
    query = "SELECT id, month FROM gold.numbers LEFT JOIN silver.numbers USING (id)"
    assert collect_sorted(new_session.sql(query)) == [(0, None)]

    warehouse.replace_tables(GOLD, {"numbers": spark.range(3)})
    silver_table.append(
        create_local_dataframe(spark, [(JANUARY, 0), (MARCH, 1)], schema), "month"
    )
    silver_table.append(create_local_dataframe(spark, [(MARCH, 2)], schema), "month")
    Warehouse.scratch(spark).materialize(spark.range(9), "numbers", GOLD)
    assert collect_sorted(new_session.sql(query)) == [
        (0, JANUARY),
        (1, MARCH),
        (2, MARCH),
    ]


def test_vacuum_removes_only_superseded_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root.path).materialize(
        spark.range(1000), "numbers", GOLD
    )
    for row_count in (100, 10, 1):
        warehouse.replace_tables(GOLD, {"numbers": spark.range(row_count)})
    table = warehouse.table(GOLD, "numbers")
    for retained_versions, expected_stored_rows in ((1, 1011), (1, 1011), (0, 1001)):
        assert len(warehouse.vacuum(retained_versions)) == 1
        assert (table.stored_rows(), table.read().count()) == (expected_stored_rows, 1)


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.table(SILVER, "months")
    schema = "month date, value int"
    table.replace(
        create_local_dataframe(
            spark, [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)], schema
        ),
        "month",
    )
    january_files = table.read([JANUARY]).inputFiles()

    table.replace_partitions(
        create_local_dataframe(spark, [(FEBRUARY, 20)], schema), "month", [MARCH]
    )

    assert collect_sorted(table.read()) == [(JANUARY, 1), (FEBRUARY, 20)]
    assert table.read([JANUARY]).inputFiles() == january_files
    assert collect_sorted(table.read([MARCH])) == []


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table(SILVER, "numbers")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))


def test_writer_removes_only_its_own_superseded_files(spark, warehouse):
    previous_run_df = Warehouse(spark, warehouse.root.path).materialize(
        spark.range(1), "numbers", SILVER
    )
    table = warehouse.table(SILVER, "numbers")
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    assert len(table.unused_folders(keep_versions=1)) == 2

    table.remove_own_superseded(keep_versions=1)

    assert len(table.unused_folders(keep_versions=1)) == 1
    assert (previous_run_df.count(), table.read().count()) == (1, 3)
    assert len((table.location / "versions").names()) == 2


def test_compaction_preserves_rows_partitions_and_label(spark, warehouse):
    table = warehouse.table(SILVER, "months")
    for value in range(3):
        batch_df = create_local_dataframe(
            spark, [(JANUARY, value), (MARCH, value)], "month date, value int"
        )
        table.append(batch_df, "month", label=f"batch-{value}")
    expected_rows = collect_sorted(table.read())

    table.compact()

    assert (collect_sorted(table.read()), table.label()) == (expected_rows, "batch-2")
    assert len(table.read([JANUARY]).inputFiles()) == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file_path = Path(urlparse(written(spark.range(3)).inputFiles()[0]).path)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not file_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")
