"""Materialize clean tables once and share them across analyses, instead of rebuilding them from raw text each time."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nightledger.plans.entities import Entity
from nightledger.sources.dataset import load_table, table_fingerprint
from nightledger.sources.warehouse import Warehouse

CLEAN_LAYER = "clean"

_active_warehouse: ContextVar[Warehouse | None] = ContextVar(
    "clean_store", default=None
)


@contextmanager
def keeping_clean_tables(warehouse: Warehouse | None) -> Iterator[None]:
    """Cache clean tables in `warehouse` for queries built in this context. Pass None to disable caching."""
    token = _active_warehouse.set(warehouse)
    try:
        yield
    finally:
        _active_warehouse.reset(token)


def load_clean_table(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    clean_func: Callable[..., DataFrame],
    through: str | None,
) -> DataFrame:
    """Load an entity's clean table up to the column `through`. A cached table is rebuilt if its raw files changed."""
    warehouse = _active_warehouse.get()
    if warehouse is None:
        return clean_func(load_table(spark, data_dir, entity.bronze_table), through)
    # Compute the fingerprint first, so a file that arrives mid-rebuild triggers another rebuild.
    fingerprint = table_fingerprint(spark, data_dir, entity.bronze_table)
    raw_df = load_table(spark, data_dir, entity.bronze_table)
    table = warehouse.table(CLEAN_LAYER, entity.name)
    if table.label() != fingerprint:
        table.replace(clean_func(raw_df), label=fingerprint)
    return table.read().select(clean_func(raw_df, through).columns)
