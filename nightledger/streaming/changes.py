"""Detect bookings, cancellations and price changes from consecutive calendar messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from nightledger.history.merges import get_partition_values
from nightledger.operators.filters import drop_missing_values
from nightledger.operators.messages import POSITION_COLUMNS, SEND_ORDER
from nightledger.operators.ordered import with_previous_row
from nightledger.plans.entities import CALENDAR
from nightledger.plans.silver import parse_messages
from nightledger.sources.scratch import written
from nightledger.sources.warehouse import GOLD, SILVER, Warehouse
from nightledger.streaming.ledger import WEIGHT, Ledger, net_postings, with_weight
from nightledger.streaming.runs import DAY, epoch_day, build_foreach_batch_writer

CALENDAR_CHANGES = "calendar_changes"


def detect_changes(events: DataFrame) -> DataFrame:
    """Return parsed calendar events that book, release or reprice a night relative to its previous event."""
    available = F.col("available")
    price = F.col("price")
    was_available = F.col("previous.available")
    old_price = F.col("previous.price")
    change_type = (
        F.when(was_available & ~available, "booked")
        .when(~was_available & available, "released")
        .when(old_price != price, "repriced")
    )
    classified = with_previous_row(
        events, CALENDAR.key, SEND_ORDER, ["available", "price"]
    ).select(
        *POSITION_COLUMNS,
        "sent_at",
        *CALENDAR.key,
        change_type.alias("change_type"),
        old_price.alias("old_price"),
        price.alias("new_price"),
    )
    return drop_missing_values(classified, ["change_type"])


def calendar_changes(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a table of calendar changes, partitioned by send date.

    A late message can invalidate a change that was already written. The full event history is therefore retained,
    and changes for the affected nights are computed with and without each micro-batch. New changes are appended;
    partitions are only overwritten when a batch retracts an earlier change.
    """
    history = Ledger(warehouse.table(SILVER, "night_sightings"), CALENDAR.key)
    table = warehouse.table(GOLD, CALENDAR_CHANGES)

    def write_changes(prior_events: DataFrame, batch: DataFrame, label: str) -> None:
        deltas = with_weight(detect_changes(prior_events.unionByName(batch).distinct()))
        if history.table.exists():
            deltas = net_postings(
                deltas.unionByName(with_weight(detect_changes(prior_events), -1))
            )
        deltas = written(deltas.withColumn(DAY, epoch_day("sent_at")))
        if deltas.filter(F.col(WEIGHT) < 0).isEmpty():
            table.append(deltas.drop(WEIGHT), DAY, label)
        else:
            days = get_partition_values(deltas, DAY)
            merged = net_postings(with_weight(table.read(days)).unionByName(deltas))
            table.replace_partitions(merged.drop(WEIGHT), DAY, days, label)

    def process_batch(batch: DataFrame, label: str) -> None:
        if table.label() != label:
            write_changes(written(history.matching(batch).drop(WEIGHT)), batch, label)
        history.post(with_weight(batch), label)

    events = parse_messages(messages, CALENDAR).select(
        *SEND_ORDER, *CALENDAR.key, "available", "price"
    )
    return build_foreach_batch_writer(events, process_batch, history.table, table)
