"""Append-only streaming state, so each micro-batch writes only its deltas.

A row is retracted by appending it again with negated amounts, and deltas are summed on read. Files are sorted by
a hash of the lookup key, which lets Parquet skip most of the data for a small batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.history.merges import get_partition_values
from nightledger.operators.grouping import keep_max_row_per_key
from nightledger.operators.joins import null_safe_join
from nightledger.operators.messages import SEND_ORDER
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import Table

WEIGHT = "weight"
SHARD = "shard"

_LOOKUP_SHARDS = 4096
_POSTINGS_PER_COMPACTION = 100


def shard_id(keys: Sequence[str], num_shards: int) -> Column:
    """Hash the key columns into one of `num_shards` shards."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards)).alias(SHARD)


def with_weight(rows: DataFrame, weight: int = 1) -> DataFrame:
    """Add a weight column that marks rows as insertions (1) or retractions (-1)."""
    return rows.withColumn(WEIGHT, F.lit(weight).cast("bigint"))


def net_postings(
    deltas: DataFrame, amount_cols: Sequence[str] = (WEIGHT,)
) -> DataFrame:
    """Sum `amount_cols` grouped by all other columns, and drop groups that net to zero."""
    sums = [
        F.sum(name).cast(deltas.schema[name].dataType).alias(name)
        for name in amount_cols
    ]
    totals = (
        deltas.groupBy(*deltas.drop(*amount_cols).columns)
        .agg(*sums)
        .select(*deltas.columns)
    )
    return totals.filter(reduce(or_, [F.col(name) != 0 for name in amount_cols]))


@dataclass(frozen=True)
class Ledger:
    """A table of deltas with additive `amounts` columns, using the `index` columns as the lookup key."""

    table: Table
    index: Sequence[str]
    amounts: Sequence[str] = (WEIGHT,)

    def post(self, deltas: DataFrame, label: str) -> None:
        """Idempotently append a batch's deltas, periodically compacting the ledger into a single folder."""
        if self.table.label() == label:
            return
        rows = deltas.select("*", shard_id(self.index, _LOOKUP_SHARDS))
        if len(self.table.folders()) < _POSTINGS_PER_COMPACTION:
            self.table.append(rows.sortWithinPartitions(SHARD), label=label)
        else:
            rows = net_postings(self.table.read().unionByName(rows), self.amounts)
            self.table.replace(rows.sortWithinPartitions(SHARD), label=label)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the net state for the lookup keys in `rows`.

        If the table does not exist yet, return an empty DataFrame with the schema of `rows` plus a weight column.
        """
        if not self.table.exists():
            return with_weight(rows.limit(0))
        keys = written(
            rows.select(*self.index, shard_id(self.index, _LOOKUP_SHARDS)).distinct()
        )
        candidates = self.table.read().filter(
            f"{SHARD} IN ({', '.join(map(str, [-1, *get_partition_values(keys, SHARD)]))})"
        )
        return net_postings(
            null_safe_join(candidates, keys, self.index, "semi").drop(SHARD),
            self.amounts,
        )

    def replacements(self, updates: DataFrame) -> DataFrame:
        """Compute the deltas that upsert `updates`, keeping the latest message per key, without applying them."""
        previous = self.matching(updates).drop(WEIGHT)
        latest = keep_max_row_per_key(
            previous.unionByName(updates), self.index, SEND_ORDER
        )
        return written(
            net_postings(with_weight(latest).unionByName(with_weight(previous, -1)))
        )
