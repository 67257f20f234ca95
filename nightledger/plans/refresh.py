"""Full refresh jobs. Each layer is overwritten entirely, and a failure stops the downstream layers."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.grouping import deduplicate
from nightledger.operators.messages import encode_records
from nightledger.plans.bronze import load_raw_tables, topics_to_bronze
from nightledger.plans.entities import ENTITIES, FILE_NAMES, Entity
from nightledger.plans.gold import MARTS, Mart
from nightledger.plans.silver import stage
from nightledger.session import run_concurrently
from nightledger.sources.csv_files import CsvRecords
from nightledger.sources.landing import LandingArea
from nightledger.sources.topics import Topics
from nightledger.sources.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse

# Reads a bronze table by name.
BronzeReader = Callable[[str], DataFrame]


def build_silver(
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    bronze: BronzeReader | None = None,
    drop_copies: bool = False,
) -> None:
    """Rebuild the entities' silver tables from the warehouse's bronze layer, or from the `bronze` reader if given.

    `drop_copies` removes exact duplicates, so that a replayed snapshot doesn't inflate the marts.
    """
    bronze = bronze or partial(warehouse.read_layer, BRONZE)
    tables = {
        entity.silver_table: stage(bronze(entity.bronze_table), entity)
        for entity in entities
    }
    if drop_copies:
        tables = {name: deduplicate(df) for name, df in tables.items()}
    warehouse.replace_tables(SILVER, tables)


def build_gold(
    warehouse: Warehouse, marts: Sequence[Mart] = MARTS, label: str | None = None
) -> None:
    """Rebuild the marts from the stored silver tables."""
    silver_tables = {
        entity: warehouse.read_layer(SILVER, entity.silver_table)
        for mart in marts
        for entity in mart.inputs
    }
    builders = {
        mart.name: partial(mart.build, *map(silver_tables.get, mart.inputs))
        for mart in marts
    }
    warehouse.replace_tables(GOLD, builders, label)


def compute_control_totals(
    warehouse: Warehouse, layers: Collection[str] = LAYERS
) -> DataFrame:
    """Return each stored table's row count and the exact sum of its control column, for reconciling runs."""
    table_specs = [
        *[(BRONZE, entity.bronze_table, None) for entity in ENTITIES],
        *[
            (
                SILVER,
                entity.silver_table,
                "price" if "price" in entity.columns else None,
            )
            for entity in ENTITIES
        ],
        *[(GOLD, mart.name, mart.control_column) for mart in MARTS],
    ]
    totals = [
        warehouse.read_layer(layer, name).select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.sum(control_column) if control_column else F.lit(None))
            .cast("decimal(28,6)")
            .alias("control_total"),
        )
        for layer, name, control_column in table_specs
        if layer in layers
    ]
    return reduce(DataFrame.union, totals)


def refresh(
    warehouse: Warehouse,
    layers: Collection[str] = (SILVER, GOLD),
    bronze: BronzeReader | None = None,
    drop_copies: bool = False,
) -> None:
    """Rebuild silver, gold or both, each from its stored upstream layer. Other layers are left unchanged."""
    if unsupported := set(layers) - {SILVER, GOLD}:
        raise ValueError(
            f"Only silver and gold can be rebuilt from stored tables, not {sorted(unsupported)}"
        )
    warehouse.create_layers()
    if SILVER in layers:
        build_silver(warehouse, bronze=bronze, drop_copies=drop_copies)
    if GOLD in layers:
        build_gold(warehouse)


def daily_refresh(
    delivery_dir: str,
    landing: LandingArea,
    topics: Topics,
    warehouse: Warehouse,
    drop_copies: bool = False,
) -> DataFrame:
    """Run the scheduled refresh, ingesting source files through topics into bronze, silver and gold.

    The job is idempotent: each file is landed once and each batch is published once, so it is safe to rerun,
    even after an interruption at any stage. Returns the control totals.
    """
    landing.land_snapshot(delivery_dir, FILE_NAMES)
    landed_batches = dict(
        zip(ENTITIES, run_concurrently(landing.spark, landing.batches, FILE_NAMES))
    )

    def publish_new_batches(entity: Entity) -> None:
        for batch, headers in landed_batches[entity].items():
            if not topics.has_batch(entity.topic, batch):
                topics.publish(
                    entity.topic, encode_records(landing.read({batch: headers})), batch
                )

    run_concurrently(warehouse.spark, publish_new_batches, ENTITIES)
    # Headers differ between files, so no single message has every column.
    topics_to_bronze(
        topics,
        warehouse,
        columns={
            entity: landing.read(landed_batches[entity]).columns for entity in ENTITIES
        },
    )
    refresh(warehouse, drop_copies=drop_copies)
    return compute_control_totals(warehouse)


def _read_current_records(
    landing: LandingArea, snapshot_date: date | None = None
) -> dict[Entity, CsvRecords]:
    records = run_concurrently(
        landing.spark,
        lambda name: landing.current_records(name, snapshot_date),
        FILE_NAMES,
    )
    return dict(zip(ENTITIES, records))


def batch_refresh(
    delivery_dir: str,
    landing: LandingArea,
    warehouse: Warehouse,
    drop_copies: bool = False,
) -> DataFrame:
    """Refresh all layers directly from source files, bypassing topics, and return the control totals.

    Bronze keeps empty fields as empty strings. A file supersedes one delivered earlier at the same path.
    """
    landing.land_snapshot(delivery_dir, FILE_NAMES)
    load_raw_tables(
        {
            entity: records.keep_empty()
            for entity, records in _read_current_records(landing).items()
        },
        warehouse,
    )
    refresh(warehouse, drop_copies=drop_copies)
    return compute_control_totals(warehouse)


def refresh_latest_snapshot(
    delivery_dirs: Mapping[date, str], landing: LandingArea, warehouse: Warehouse
) -> DataFrame:
    """Land a folder of files for each snapshot date and serve the latest snapshot received so far.

    A newer snapshot replaces the previous one entirely. Additional files for the serving snapshot are added to it,
    superseding any at the same path. Files for older snapshots are landed but not loaded. The job is safe to rerun,
    even after an interruption. Returns the `action` ('replaced', 'added' or 'ignored'), the `serving_snapshot` and
    the control totals.
    """
    landing_reports = {
        day: landing.land_snapshot(folder, FILE_NAMES, day)
        for day, folder in sorted(delivery_dirs.items())
    }
    snapshots = landing.files().dropna(subset="snapshot_date").groupBy("snapshot_date")
    latest_snapshot = (
        snapshots.agg(F.min("landing_no"), F.max("landing_no"))
        .orderBy(F.desc("snapshot_date"))
        .first()
    )
    if latest_snapshot is None:
        raise FileNotFoundError("No snapshot has been landed")
    serving_date, first_landing_no, last_landing_no = latest_snapshot

    # Gold is written last, so its label marks all three layers as built from these files.
    label = f"{serving_date}/{last_landing_no}"
    if any(warehouse.table(GOLD, mart.name).label() != label for mart in MARTS):
        load_raw_tables(_read_current_records(landing, serving_date), warehouse)
        refresh(warehouse, [SILVER])
        build_gold(warehouse, label=label)

    delivery_landing_no = (
        landing_reports[serving_date].agg(F.min("landing_no")).first()[0]
        if serving_date in landing_reports
        else None
    )
    action = {None: "ignored", first_landing_no: "replaced"}.get(
        delivery_landing_no, "added"
    )
    status_columns = F.lit(action).alias("action"), F.lit(serving_date).alias(
        "serving_snapshot"
    )
    return compute_control_totals(warehouse).select(*status_columns, "*")
