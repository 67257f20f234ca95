"""Registry of streaming jobs, each connected to its source topics and a target warehouse."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS, Entity
from nightledger.plans.silver import clean_listings, parse_messages
from nightledger.sources.scratch import written
from nightledger.sources.topics import TopicReader
from nightledger.sources.warehouse import BRONZE, Warehouse
from nightledger.streaming import changes, ingest, marts, monitoring

TopicJob = Callable[[TopicReader, Warehouse], DataStreamWriter]


def _make_topic_job(
    job: Callable[..., DataStreamWriter], *entities: Entity
) -> TopicJob:
    """Create a job that reads the given entities' topics, or all topics if none are given."""
    return lambda topics, warehouse: job(
        topics.replay_topic(*[entity.topic for entity in entities]), warehouse
    )


def _make_topic_job_with_listings(
    job: Callable[..., DataStreamWriter], entity: Entity
) -> TopicJob:
    """Create a job that also looks up areas in a snapshot of the warehouse's listings taken at startup."""

    def build_writer(topics: TopicReader, warehouse: Warehouse) -> DataStreamWriter:
        listings = clean_listings(
            warehouse.read_layer(BRONZE, LISTINGS.bronze_table),
            through="neighbourhood_group",
        )
        return job(topics.replay_topic(entity.topic), written(listings), warehouse)

    return build_writer


def append_table_path(warehouse: Warehouse, entity: Entity) -> str:
    """Return the unversioned Parquet path where a stateless stream appends an entity's typed rows."""
    return (warehouse.root / "appended" / entity.name).path


def _build_silver_calendar_writer(
    topics: TopicReader, warehouse: Warehouse
) -> DataStreamWriter:
    calendar = parse_messages(topics.replay_topic(CALENDAR.topic), CALENDAR)
    return ingest.ParquetAppendSink(
        calendar, append_table_path(warehouse, CALENDAR)
    ).writer()


def review_files(landing_path: str, warehouse: Warehouse) -> DataStreamWriter:
    """Build the writer for review files. This is the only job that reads a landing folder instead of topics."""
    reviews = ingest.read_review_stream(warehouse.spark, landing_path)
    return ingest.ParquetAppendSink(
        reviews, append_table_path(warehouse, REVIEWS)
    ).writer()


TOPIC_JOBS: dict[str, TopicJob] = {
    "silver_calendar": _build_silver_calendar_writer,
    "route_messages": _make_topic_job(ingest.route_messages),
    "neighbourhood_pricing": _make_topic_job(marts.neighbourhood_pricing, LISTINGS),
    "monthly_availability": _make_topic_job_with_listings(
        marts.monthly_availability, CALENDAR
    ),
    "host_review_counts": _make_topic_job(marts.host_review_counts, LISTINGS, REVIEWS),
    "review_demand": _make_topic_job_with_listings(marts.review_demand, REVIEWS),
    "calendar_changes": _make_topic_job(changes.calendar_changes, CALENDAR),
    "topic_throughput": _make_topic_job(monitoring.topic_throughput),
    "publish_sessions": _make_topic_job(monitoring.publish_sessions),
}
