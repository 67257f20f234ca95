"""DuckDB SQL that computes the streaming jobs' final output from the raw tables."""

from nightledger.functions import duckdb_sql as sql
from nightledger.plans import duckdb_sql as plans
from nightledger.plans.entities import CALENDAR, ENTITIES, LISTINGS, REVIEWS, Entity
from nightledger.quality.duckdb_sql import build_malformed_conditions


def _build_latest_records_sql(entity: Entity) -> str:
    order_by = ["sent_at", "partition_no", "offset_no"]
    return plans.build_max_row_per_key_sql(
        plans.build_typed_messages_sql(entity), ", ".join(entity.key), order_by
    )


def _build_validation_errors_sql(entity: Entity) -> str:
    missing_key = " OR ".join(f"{field.source} IS NULL" for field in entity.required)
    select_list = ", ".join(f"nullif({name}, '') AS {name}" for name in entity.sources)
    return f"""
        SELECT '{entity.topic}' AS topic, partition_no, offset_no,
               CASE WHEN {missing_key} THEN 'missing_key'
                    WHEN {" OR ".join(build_malformed_conditions(entity).values())} THEN 'malformed_value' END AS fault
        FROM (SELECT partition_no, offset_no, {select_list} FROM ({plans.build_decode_sql(entity.topic, entity.sources)}))"""


SILVER_CALENDAR = plans.build_typed_messages_sql(CALENDAR)

_POSITIONAL_REVIEWS = f"""(
    SELECT file_id, {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(REVIEWS.sources, start=1))}
    FROM (SELECT file_id, unnest(records[2:]) AS fields FROM ({plans.SPLIT_FILES}) WHERE file_name = 'reviews.csv'))"""
DELIVERED_REVIEWS = plans.build_lenient_cast_sql(
    REVIEWS, _POSITIONAL_REVIEWS, ["file_id"]
)

DEAD_LETTERS = f"""
    SELECT topic, partition_no, offset_no,
           CASE WHEN NOT {sql.is_json_object("payload")} THEN 'not_an_object'
                WHEN topic NOT IN ('listings', 'reviews', 'calendar') THEN 'unknown_topic' ELSE fault END AS reason,
           payload
    FROM topic_messages LEFT JOIN ({sql.union_all(map(_build_validation_errors_sql, ENTITIES))}) USING (topic, partition_no, offset_no)
    WHERE reason IS NOT NULL"""

LIVE_PRICING = plans.build_pricing_sql(_build_latest_records_sql(LISTINGS))
LIVE_AVAILABILITY = plans.build_availability_sql(
    _build_latest_records_sql(CALENDAR), plans.CLEAN_LISTINGS
)

HOST_REVIEW_COUNTS = f"""
    SELECT host_id, count(DISTINCT listing_id) AS total_listings, count(DISTINCT review_id) AS review_count_verified,
           max(review_date) AS latest_review
    FROM ({_build_latest_records_sql(LISTINGS)}) LEFT JOIN ({plans.build_typed_messages_sql(REVIEWS)}) USING (listing_id)
    WHERE host_id IS NOT NULL GROUP BY host_id"""

CALENDAR_CHANGES = f"""
    SELECT partition_no, offset_no, sent_at, listing_id, calendar_date,
           CASE WHEN lag(available) OVER night > available THEN 'booked'
                WHEN lag(available) OVER night < available THEN 'released'
                WHEN lag(price) OVER night <> price THEN 'repriced' END AS change_type,
           lag(price) OVER night AS old_price, price AS new_price
    FROM ({SILVER_CALENDAR})
    WINDOW night AS (PARTITION BY listing_id, calendar_date ORDER BY sent_at, partition_no, offset_no)
    QUALIFY change_type IS NOT NULL"""

REVIEW_DEMAND = f"""
    WITH reviews AS (SELECT DISTINCT review_id, listing_id, review_date FROM ({plans.build_typed_messages_sql(REVIEWS)}))
    SELECT neighbourhood, window_start, window_start + 28 AS window_end, count(*) AS review_count
    FROM (SELECT listing_id, review_date - CAST(unnest(range(28)) AS INTEGER) AS window_start FROM reviews)
    JOIN ({plans.CLEAN_LISTINGS}) USING (listing_id) WHERE dayname(window_start) = 'Monday' GROUP BY ALL"""

TOPIC_THROUGHPUT = """
    SELECT topic, date_trunc('minute', sent_at) AS minute_start, count(*) AS message_count,
           CAST(sum(strlen(payload)) AS BIGINT) AS payload_bytes, max(strlen(payload)) AS max_payload_bytes
    FROM topic_messages GROUP BY ALL"""

PUBLISH_SESSIONS = """
    WITH gaps AS (SELECT topic, sent_at, sent_at - lag(sent_at) OVER (PARTITION BY topic ORDER BY sent_at) AS gap
                  FROM topic_messages)
    SELECT topic, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS message_count
    FROM (SELECT *, count(*) FILTER (gap > INTERVAL 10 SECOND) OVER (PARTITION BY topic ORDER BY sent_at) AS burst
          FROM gaps)
    GROUP BY topic, burst"""
