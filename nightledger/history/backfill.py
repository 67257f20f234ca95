"""Backfill serving tables from archived snapshots. Only per-snapshot summaries are collected to the driver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.measures import CENTS_TYPE
from nightledger.history.archive import previous_snapshot_value, with_adjacent_snapshots
from nightledger.history.merges import get_partition_values
from nightledger.operators.filters import all_present
from nightledger.plans.entities import LISTINGS
from nightledger.plans.gold import PRICING_KEY, neighbourhood_pricing
from nightledger.plans.product import export_pricing
from nightledger.plans.silver import stage
from nightledger.quality.contract import (
    PRICING_CONTRACT,
    DataContract,
    build_contract_report,
)
from nightledger.session import run_concurrently
from nightledger.sources.local import create_local_dataframe
from nightledger.sources.scratch import create_scratch_folder
from nightledger.sources.warehouse import Table


def rebuild_keeps_last_good(archive_raw: DataFrame, silver_table: Table) -> DataFrame:
    """Overwrite the silver listings with each snapshot in date order, skipping snapshots with malformed values.

    Returns one row per snapshot showing whether it succeeded, and which snapshot and row count were served afterwards.
    """
    # Validating all snapshots in one pass is cheaper than letting each invalid one fail mid-write.
    is_malformed = (
        all_present(LISTINGS.not_null, LISTINGS.not_empty) & LISTINGS.is_malformed
    )
    validation_results = (
        archive_raw.groupBy("snapshot_date").agg(~F.bool_or(is_malformed)).collect()
    )
    report_rows = []
    for snapshot, is_valid in sorted(validation_results):
        if is_valid:
            df = stage(archive_raw.filter(F.col("snapshot_date") == snapshot), LISTINGS)
            silver_table.replace(df, label=snapshot.isoformat())
        report_rows.append(
            (
                snapshot,
                is_valid,
                silver_table.label(),
                silver_table.read().count() if silver_table.exists() else None,
            )
        )
    schema = "snapshot_date date, succeeded boolean, serving_snapshot string, serving_rows bigint"
    df = create_local_dataframe(archive_raw.sparkSession, report_rows, schema)
    return df.withColumn("serving_snapshot", F.col("serving_snapshot").try_cast("date"))


def pricing_backfill(archive: DataFrame, table: Table) -> None:
    """Backfill the pricing mart for each snapshot, including the change in median price since the previous snapshot."""
    marts = neighbourhood_pricing(archive, within=["snapshot_date"])
    median_change = F.col("median_price") - previous_snapshot_value(
        F.col("median_price"), PRICING_KEY
    )
    df = with_adjacent_snapshots(marts, archive).select(
        *marts.columns, median_change.cast(CENTS_TYPE).alias("median_change")
    )
    table.replace_partitions(
        df, "snapshot_date", get_partition_values(archive, "snapshot_date")
    )


def publish_if_contract_passes(
    archive: DataFrame,
    target_table: Table,
    csv_path: str,
    contract: DataContract = PRICING_CONTRACT,
) -> DataFrame:
    """Publish each snapshot's pricing mart as a table and CSV file in date order, skipping any that fail the contract.

    Returns one row per snapshot showing the failed metrics and which snapshot was live afterwards.
    """
    spark = archive.sparkSession
    staging_table = Table(create_scratch_folder(spark, "candidates"))
    staging_table.replace(
        neighbourhood_pricing(archive, within=["snapshot_date"]), "snapshot_date"
    )

    def audit_snapshot(snapshot: date) -> tuple[DataFrame, int, list[str]]:
        mart = staging_table.read([snapshot]).drop("snapshot_date")
        failed_metrics = sorted(
            row.metric
            for row in build_contract_report(mart, contract).collect()
            if not row.passed
        )
        return mart, mart.count(), failed_metrics

    snapshots = sorted(get_partition_values(archive, "snapshot_date"))
    report_rows = []
    for snapshot, (mart, row_count, failed_metrics) in zip(
        snapshots, run_concurrently(spark, audit_snapshot, snapshots)
    ):
        if not failed_metrics:
            prepared_version = target_table.prepare(mart)
            export_pricing(mart, csv_path)
            target_table.publish(prepared_version, label=snapshot.isoformat())
        report_rows.append(
            (
                snapshot,
                row_count,
                ",".join(failed_metrics),
                not failed_metrics,
                target_table.label(),
            )
        )
    schema = "snapshot_date date, mart_rows bigint, failed_metrics string, published boolean, live_snapshot string"
    return create_local_dataframe(spark, report_rows, schema).withColumn(
        "live_snapshot", F.col("live_snapshot").try_cast("date")
    )
