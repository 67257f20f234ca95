"""Quarantine malformed rows during staging instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.filters import drop_missing_values
from nightledger.plans.entities import Entity
from nightledger.plans.silver import stage
from nightledger.sources.warehouse import Table, replace_atomically


def stage_or_quarantine(
    raw_df: DataFrame,
    entity: Entity,
    silver_table: Table,
    quarantine_table: Table,
    passthrough_columns: Sequence[str] = (),
) -> None:
    """Overwrite `silver_table` with the typed valid rows and `quarantine_table` with the unmodified malformed rows.

    Rows with a missing key are dropped, as in regular staging, and are written to neither table.
    """
    filtered_df = drop_missing_values(raw_df, entity.not_null, entity.not_empty)
    valid_df = filtered_df.filter(~entity.is_malformed)
    malformed_df = filtered_df.filter(entity.is_malformed)
    replace_atomically(
        {
            silver_table: stage(valid_df, entity, passthrough_columns),
            quarantine_table: malformed_df,
        }
    )


def find_malformed_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Explode bronze rows into one row per malformed value, adding its `column_name` and `raw_value`."""
    violations = [
        F.when(
            is_malformed,
            F.struct(
                F.lit(column).alias("column_name"), F.col(column).alias("raw_value")
            ),
        )
        for column, is_malformed in entity.rejections.items()
    ]
    return raw_df.select("*", F.inline(F.array_compact(F.array(*violations))))
