"""DuckDB SQL equivalents of the data quality checks and audits, run against the raw tables."""

from nightledger.functions import duckdb_sql as sql
from nightledger.plans import duckdb_sql as plans
from nightledger.plans.entities import CALENDAR, ENTITIES, LISTINGS, REVIEWS, Entity

_STAGED_SQL = {
    LISTINGS: plans.STG_LISTINGS,
    REVIEWS: plans.STG_REVIEWS,
    CALENDAR: plans.STG_CALENDAR,
}
_CLEAN_SQL = {
    LISTINGS: plans.CLEAN_LISTINGS,
    REVIEWS: plans.CLEAN_REVIEWS,
    CALENDAR: plans.CLEAN_CALENDAR,
}

STAGING_TESTS = f"""
    WITH listings AS ({plans.STG_LISTINGS})
    SELECT *, failures = 0 AS passed FROM (
        SELECT 'stg_listings' AS table_name, 'listing_id' AS column_name, 'not_null' AS test_name,
               count(*) - count(listing_id) AS failures FROM listings
        UNION ALL SELECT 'stg_listings', 'listing_id', 'unique', count(listing_id)
                  FROM (SELECT listing_id FROM listings GROUP BY 1 HAVING count(*) > 1)
        UNION ALL SELECT 'stg_reviews', 'review_id', 'not_null', count(*) - count(review_id)
                  FROM ({plans.STG_REVIEWS}))"""

METRIC_COUNTS = {
    "completeness": "count(neighbourhood || room_type || avg_price || listing_count)",
    "uniqueness": "count(DISTINCT (neighbourhood, room_type))",
    "validity": sql.count_where("avg_price > 0"),
}
METRIC_THRESHOLDS = {"completeness": 99, "uniqueness": 100, "validity": 99}
UNKNOWN_ROOM_TYPE = (
    "room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')"
)

PRICING_CONTRACT_REPORT = f"WITH mart AS ({plans.NEIGHBOURHOOD_PRICING}) " + sql.union_all(
    f"""SELECT '{metric}' AS metric, {sql.rounded_ratio(f"100 * {METRIC_COUNTS[metric]}", "count(*)")} AS value_pct,
               CAST({threshold} AS DECIMAL(18,2)) AS threshold_pct,
               count(*) > 0 AND 100 * {METRIC_COUNTS[metric]} >= {threshold} * count(*) AS passed FROM mart"""
    for metric, threshold in METRIC_THRESHOLDS.items()
)

_NULLABLE_COLUMNS = ("neighbourhood_group", "avg_rating", "avg_reviews_per_month")
PRICING_COLUMN_CHECK = f"WITH mart AS ({plans.NEIGHBOURHOOD_PRICING}) " + sql.union_all(
    f"""SELECT '{name}' AS column_name, {name in _NULLABLE_COLUMNS} AS nullable, true AS type_ok,
               count(*) - count({name}) AS null_count,
               {sql.count_where(UNKNOWN_ROOM_TYPE if name == "room_type" else "false")} AS disallowed_count,
               disallowed_count = 0 AND (nullable OR null_count = 0) AS passed FROM mart"""
    for name in (
        "neighbourhood",
        "room_type",
        "listing_count",
        "avg_price",
        "median_price",
        *_NULLABLE_COLUMNS,
    )
)

PRICING_VOLUME_FRESHNESS = f"""
    SELECT count(*) AS row_count, count(DISTINCT neighbourhood) AS neighbourhood_count,
           CAST(coalesce(sum(listing_count), 0) AS BIGINT) AS listings_covered, DATE '2025-09-01' AS snapshot_date,
           DATE '2026-05-10' AS run_date, CAST(run_date - snapshot_date AS INTEGER) AS snapshot_age_days
    FROM ({plans.NEIGHBOURHOOD_PRICING})"""

RAW_COLUMN_PROFILE = sql.union_all(
    f"""SELECT '{entity.bronze_table}' AS table_name, column_name, count(*) AS row_count,
               count(*) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
               count(*) FILTER (cell = 'N/A') AS sentinel_count, count(DISTINCT cell) AS distinct_count,
               CAST(max(length(cell)) AS INTEGER) AS max_length
        FROM {entity.bronze_table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY ALL"""
    for entity in ENTITIES
)

# Patterns for raw values treated as null, keyed by parser. Parsers without null sentinels are omitted.
_NULL_PATTERNS = {
    sql.money: "[$,]*",
    sql.percent: "%*|N/A",
    sql.day: "",
    sql.decimal: "",
}


def build_malformed_conditions(entity: Entity) -> dict[str, str]:
    """Map each bronze column that can fail parsing to a SQL predicate matching its malformed values."""
    conditions = {}
    for field in entity.fields:
        parser = plans.PARSERS.get(field.name)
        if parser:
            null_pattern = (
                "" if field.name in ("bedrooms", "beds") else _NULL_PATTERNS.get(parser)
            )
            has_value = (
                f"{field.source} IS NOT NULL"
                if null_pattern is None
                else f"{field.source} NOT SIMILAR TO '{null_pattern}'"
            )
            conditions[field.source] = (
                f"({has_value} AND {parser(field.source)} IS NULL)"
            )
    return conditions


MALFORMED_ARCHIVE_VALUES = sql.union_all(
    f"""SELECT snapshot_date, loaded_at, id AS raw_id, '{name}' AS column_name, {name} AS raw_value
        FROM listing_archive WHERE id <> '' AND {condition}"""
    for name, condition in build_malformed_conditions(LISTINGS).items()
)

CSV_FILE_AUDIT = f"""
    WITH files AS (SELECT *, coalesce(records[1], []) AS header FROM ({plans.SPLIT_FILES}))
    SELECT file_id, file_name, CAST(len(header) AS INTEGER) AS header_fields, len(records[2:]) AS record_count,
           len([1 FOR fields IN records IF len(fields) < len(header)]) AS short_records,
           len([1 FOR fields IN records IF len(fields) > len(header)]) AS long_records,
           CAST(list_unique(flatten(list(header) OVER (PARTITION BY file_name))) - list_unique(header) AS INTEGER)
               AS missing_columns
    FROM files"""

TOPIC_LOG_AUDIT = """
    SELECT topic, partition_no, count(*) AS message_count, min(offset_no) AS first_offset,
           max(offset_no) AS last_offset, last_offset - first_offset + 1 - message_count AS missing_offsets,
           count(*) FILTER (sent_at < latest - INTERVAL 60 SECOND) AS late_count,
           count(*) FILTER (copy_no > 1) AS replayed_count
    FROM (SELECT *, max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS latest,
                 row_number() OVER (PARTITION BY topic, payload ORDER BY sent_at, partition_no, offset_no) AS copy_no
          FROM topic_messages)
    GROUP BY topic, partition_no"""

TOPIC_SCHEMA_DRIFT = f"""
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY topic) AS total,
               row_number() OVER (PARTITION BY topic ORDER BY partition_no, offset_no) = 1 AS is_first
        FROM ({plans.OBJECT_MESSAGES}))
    SELECT topic, field_name, count(*) AS message_count, max(total) - count(*) AS absent_count,
           min(sent_at) AS first_seen, max(sent_at) AS last_seen, bool_or(is_first) AS in_first_message
    FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM objects) GROUP BY ALL"""

DUPLICATE_KEYS = sql.union_all(
    f"""SELECT '{entity.silver_table}' AS table_name, {entity.key[0]} AS key_id,
               CAST({"calendar_date" if entity is CALENDAR else "NULL"} AS DATE) AS key_date,
               count(*) AS row_count, count(DISTINCT staged) AS version_count
        FROM ({_STAGED_SQL[entity]}) staged GROUP BY {", ".join(entity.key)} HAVING count(*) > 1"""
    for entity in ENTITIES
)

LAYER_RECONCILIATION = sql.union_all(
    f"""WITH raw AS (FROM {entity.bronze_table}), keyed AS ({plans.build_lenient_cast_sql(entity, entity.bronze_table)})
        SELECT '{entity.bronze_table}' AS table_name, (SELECT count(*) FROM raw) AS raw_rows,
               (SELECT count(*) FROM raw) - (SELECT count(*) FROM keyed) AS keyless_rows,
               (SELECT count(*) FROM keyed) - count(*) AS duplicate_rows, count(*) FILTER (NOT known) AS orphan_rows,
               count(DISTINCT listing_id) FILTER (NOT known) AS orphan_listings, count(*) FILTER (known) AS usable_rows
        FROM (SELECT listing_id, listing_id IN (SELECT listing_id FROM ({plans.CLEAN_LISTINGS})) AS known
              FROM ({_CLEAN_SQL[entity]}))"""
    for entity in ENTITIES
)

REVIEW_COUNT_RECONCILIATION = f"""
    WITH verified AS (
        SELECT listing_id, count(*) AS reviews, min(review_date) AS verified_first, max(review_date) AS verified_last
        FROM ({plans.CLEAN_REVIEWS}) GROUP BY 1)
    SELECT listing_id,
           CASE WHEN listings.listing_id IS NULL THEN 'unknown_listing'
                WHEN number_of_reviews IS DISTINCT FROM coalesce(reviews, 0) THEN 'count_differs'
                WHEN (first_review, last_review) IS DISTINCT FROM (verified_first, verified_last) THEN 'dates_differ'
           END AS finding,
           number_of_reviews AS reported_count, coalesce(reviews, 0) AS verified_count,
           first_review AS reported_first, verified_first, last_review AS reported_last, verified_last
    FROM ({plans.CLEAN_LISTINGS}) listings FULL JOIN verified USING (listing_id) WHERE finding IS NOT NULL"""

PRICE_OUTLIERS = f"""
    WITH listings AS (SELECT *, (neighbourhood, room_type) AS segment FROM ({plans.CLEAN_LISTINGS})),
         quartiles AS (
             SELECT segment, {sql.quantile("price", 0.25, 4)} AS segment_q1,
                    {sql.quantile("price", 0.75, 4)} AS segment_q3
             FROM listings WHERE price > 0 AND price <= 10000 GROUP BY 1)
    SELECT listing_id, neighbourhood, room_type, price,
           CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 10000 THEN 'extreme'
                WHEN 2 * price < 5 * segment_q1 - 3 * segment_q3 THEN 'low'
                WHEN 2 * price > 5 * segment_q3 - 3 * segment_q1 THEN 'high' END AS reason, segment_q1, segment_q3
    FROM listings LEFT JOIN quartiles ON listings.segment IS NOT DISTINCT FROM quartiles.segment
    WHERE reason IS NOT NULL"""

CALENDAR_COVERAGE = f"""
    WITH days AS (
        SELECT *, lead(calendar_date) OVER (PARTITION BY listing_id ORDER BY calendar_date) - calendar_date - 1 AS gap
        FROM ({plans.CLEAN_CALENDAR}))
    SELECT listing_id, min(calendar_date) AS first_date, max(calendar_date) AS last_date,
           count(calendar_date) AS days_present, coalesce(last_date - first_date + 1 - days_present, 0) AS days_missing,
           count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS longest_gap
    FROM ({plans.CLEAN_LISTINGS}) LEFT JOIN days USING (listing_id) GROUP BY listing_id"""

ABANDONED_LISTINGS = f"""
    WITH reviews AS (SELECT listing_id, max(review_date) AS latest_review FROM ({plans.CLEAN_REVIEWS}) GROUP BY 1),
         ahead AS (SELECT listing_id, calendar_date, available FROM ({plans.CLEAN_CALENDAR})
                   WHERE calendar_date >= DATE '2025-09-23')
    SELECT listing_id, host_id, neighbourhood, latest_review,
           CAST(DATE '2025-09-23' - latest_review AS INTEGER) AS days_since_review,
           count(calendar_date) AS calendar_days
    FROM ({plans.CLEAN_LISTINGS}) LEFT JOIN reviews USING (listing_id) LEFT JOIN ahead USING (listing_id)
    WHERE coalesce(latest_review < DATE '2024-09-23', true) GROUP BY ALL HAVING count(*) FILTER (available) = 0"""
