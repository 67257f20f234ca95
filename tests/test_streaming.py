"""Tests for streaming jobs with out-of-order messages, restarts and crashes between writes in a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nightledger.plans.entities import LISTINGS
from nightledger.sources.dataset import load_table
from nightledger.sources.topics import MessageLog
from nightledger.sources.warehouse import BRONZE, GOLD, SILVER, Table
from nightledger.streaming import changes, duckdb_sql, ingest, marts, monitoring
from nightledger.streaming.jobs import TOPIC_JOBS
from nightledger.streaming.runs import run_available_now
from tests.builders import (
    make_listing,
    make_message,
    make_messages_df,
    make_calendar_row,
    make_bronze_df,
    make_review,
)
from tests.support import assert_matches_sql, collect_sorted

FINAL_TABLES = {
    "route_messages": (SILVER, ingest.DEAD_LETTERS_TABLE, duckdb_sql.DEAD_LETTERS),
    "neighbourhood_pricing": (GOLD, marts.LIVE_PRICING, duckdb_sql.LIVE_PRICING),
    "monthly_availability": (
        GOLD,
        marts.LIVE_AVAILABILITY,
        duckdb_sql.LIVE_AVAILABILITY,
    ),
    "host_review_counts": (
        GOLD,
        marts.LIVE_HOST_REVIEWS,
        duckdb_sql.HOST_REVIEW_COUNTS,
    ),
    "review_demand": (GOLD, marts.LIVE_REVIEW_DEMAND, duckdb_sql.REVIEW_DEMAND),
    "calendar_changes": (GOLD, changes.CALENDAR_CHANGES, duckdb_sql.CALENDAR_CHANGES),
    "topic_throughput": (
        GOLD,
        monitoring.TOPIC_THROUGHPUT,
        duckdb_sql.TOPIC_THROUGHPUT,
    ),
    "publish_sessions": (
        GOLD,
        monitoring.PUBLISH_SESSIONS,
        duckdb_sql.PUBLISH_SESSIONS,
    ),
}


class StreamJobRunner:
    """Run a streaming job over an append-only message log, restarting from its checkpoint each time."""

    def __init__(self, job, warehouse, folder):
        self.job = job
        self.warehouse = warehouse
        self.folder = folder

    def receive(self, messages):
        messages_df = (
            make_messages_df(self.warehouse.spark, messages)
            if isinstance(messages, list)
            else messages
        )
        messages_df.write.mode("append").parquet(str(self.folder / "log"))
        return self.run()

    def run(self):
        log = MessageLog(self.warehouse.spark, str(self.folder / "log"))
        run_available_now(
            TOPIC_JOBS[self.job](log, self.warehouse), str(self.folder / "checkpoint")
        )
        return self.warehouse.read_layer(*FINAL_TABLES[self.job][:2])


def crash_after_writes(patch, max_writes):
    """Patch `Table.publish` to raise immediately after `max_writes` table commits."""
    original_publish = Table.publish
    published_tables = []

    def publish_then_crash(table, *args, **kwargs):
        if len(published_tables) < max_writes:
            published_tables.append(table)
            original_publish(table, *args, **kwargs)
        if len(published_tables) >= max_writes:
            raise OSError("lost the machine")

    patch.setattr(Table, "publish", publish_then_crash)


@pytest.mark.parametrize("job", FINAL_TABLES)
def test_output_is_unaffected_by_arrival_order_and_crashes(
    spark, data_dir, warehouse, tmp_path, job
):
    warehouse.materialize(
        load_table(spark, data_dir, LISTINGS.bronze_table),
        LISTINGS.bronze_table,
        BRONZE,
    )
    messages = load_table(spark, data_dir, "topic_messages")
    first_batch, *later_batches = [
        messages.filter(F.pmod(F.xxhash64(*messages.columns), 3) == bucket)
        for bucket in range(3)
    ]
    runner = StreamJobRunner(job, warehouse, tmp_path)

    result = runner.receive(first_batch)
    table_count = sum(layer != BRONZE for layer, _ in warehouse.tables())
    for batch, max_writes in zip(later_batches, (1, table_count)):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost the machine"
        ):
            crash_after_writes(patch, max_writes)
            runner.receive(batch)
        result = runner.run()

    assert_matches_sql(
        result.drop("shard", "year", "week_no", "day_no"),
        FINAL_TABLES[job][2],
        data_dir,
    )
    if job == "route_messages":
        routed_counts = [
            table.read().count()
            for (layer, _), table in warehouse.tables().items()
            if layer == SILVER
        ]
        assert sum(routed_counts) == messages.count()


def make_sample_messages(listing_id, price):
    day = f"{2010 + listing_id % 16}-06-15"
    second = listing_id % 16 * 86_400 + price
    payloads = {
        "listings": make_listing(
            listing_id,
            f"${price}",
            f"Area {listing_id % 100}",
            host_id=listing_id + price,
        ),
        "reviews": make_review(listing_id, 1000 * price + listing_id, day),
        "calendar": make_calendar_row(listing_id, day, price=f"${price}"),
    }
    return [
        make_message(topic, 1000 * price + listing_id, payload, second)
        for topic, payload in payloads.items()
    ]


@pytest.mark.parametrize(
    "job",
    [job for job in FINAL_TABLES if job not in ("route_messages", "topic_throughput")],
)
def test_incremental_update_rewrites_small_fraction_of_state(
    spark, warehouse, tmp_path, job
):
    def count_stored_rows():
        return sum(
            table.stored_rows()
            for (layer, _), table in warehouse.tables().items()
            if layer != BRONZE
        )

    listings = [
        make_listing(listing_id, neighbourhood=f"Area {listing_id % 100}")
        for listing_id in range(400)
    ]
    warehouse.materialize(
        make_bronze_df(spark, LISTINGS, listings), LISTINGS.bronze_table, BRONZE
    )
    runner = StreamJobRunner(job, warehouse, tmp_path)
    runner.receive(
        [
            message
            for listing_id in range(400)
            for message in make_sample_messages(listing_id, 1)
        ]
    )
    initial_row_count = count_stored_rows()
    runner.receive(make_sample_messages(7, 2))
    assert 0 < count_stored_rows() - initial_row_count < initial_row_count / 10


def test_new_checkpoint_does_not_skip_first_batch(warehouse, tmp_path):
    for run_index in range(2):
        runner = StreamJobRunner("route_messages", warehouse, tmp_path / str(run_index))
        dead_letters = runner.receive([make_message("legacy", run_index, {})])
    assert collect_sorted(dead_letters, "offset_no") == [(0,), (1,)]


def test_dead_letters_record_first_matching_rejection_reason(warehouse, tmp_path):
    # The invalid payloads are synthetic.
    payloads = [
        ("legacy", '{"id": '),
        ("legacy", {}),
        ("reviews", make_review("x", "")),
        ("calendar", make_calendar_row(1, "2025-02-30")),
        ("listings", make_listing(1, host_id="", date="not a listing column")),
    ]
    messages = [
        make_message(topic, offset, payload)
        for offset, (topic, payload) in enumerate(payloads)
    ]
    dead_letters = StreamJobRunner("route_messages", warehouse, tmp_path).receive(
        messages
    )
    reasons = ["not_an_object", "unknown_topic", "missing_key", "malformed_value"]
    assert collect_sorted(dead_letters, "offset_no", "reason") == list(
        enumerate(reasons)
    )
    assert collect_sorted(
        warehouse.read_layer(SILVER, ingest.accepted_table_name(LISTINGS)), "listing_id"
    ) == [(1,)]


def test_pricing_group_is_deleted_when_no_listings_remain(warehouse, tmp_path):
    runner = StreamJobRunner("neighbourhood_pricing", warehouse, tmp_path)
    runner.receive(
        [
            make_message("listings", 0, make_listing(1)),
            make_message("listings", 1, make_listing(2, "$5", "East")),
        ]
    )
    moved_listing = make_listing(1, "$60", "South")
    unpriced_listing = make_listing(2, "", "East")
    runner.receive(
        [
            make_message("listings", 2, moved_listing, second=9),
            make_message("listings", 3, unpriced_listing, second=9),
        ]
    )
    pricing = runner.receive(
        [make_message("listings", 4, make_listing(1, "$70", "West"), second=5)]
    )
    assert collect_sorted(pricing, "neighbourhood", "median_price") == [("South", 60)]


def test_review_counts_handle_late_arriving_listing_and_host_change(
    warehouse, tmp_path
):
    runner = StreamJobRunner("host_review_counts", warehouse, tmp_path)
    assert (
        collect_sorted(
            runner.receive(
                [
                    make_message("reviews", offset, make_review(1, 100))
                    for offset in (0, 1)
                ]
            )
        )
        == []
    )
    for offset, host_id in enumerate([10, 20]):
        counts = runner.receive(
            [make_message("listings", offset, make_listing(1, host_id=host_id))]
        )
        assert collect_sorted(counts, "host_id", "review_count_verified") == [
            (host_id, 1)
        ]


def test_late_message_supersedes_emitted_change_event(warehouse, tmp_path):
    runner = StreamJobRunner("calendar_changes", warehouse, tmp_path)
    available_row = make_calendar_row(1, "2025-10-05", "t")
    booked_row = make_calendar_row(1, "2025-10-05", "f")
    change_events = runner.receive(
        [
            make_message("calendar", 0, available_row),
            make_message("calendar", 1, booked_row, second=9),
        ]
    )
    assert collect_sorted(change_events, "offset_no", "change_type") == [(1, "booked")]
    change_events = runner.receive([make_message("calendar", 2, booked_row, second=5)])
    assert collect_sorted(change_events, "offset_no", "change_type") == [(2, "booked")]


def test_late_message_merges_adjacent_sessions(warehouse, tmp_path):
    runner = StreamJobRunner("publish_sessions", warehouse, tmp_path)
    sessions = runner.receive(
        [
            make_message("a", offset, "", second)
            for offset, second in enumerate([0, 10, 20.000001])
        ]
    )
    assert collect_sorted(sessions, "message_count") == [(1,), (2,)]
    assert collect_sorted(
        runner.receive([make_message("a", 3, "", second=15)]), "message_count"
    ) == [(4,)]
