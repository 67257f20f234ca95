"""DuckDB SQL equivalents of the refresh queries, defined over the raw tables."""

from collections.abc import Sequence

from nightledger.functions import duckdb_sql as sql
from nightledger.plans.entities import (
    CALENDAR,
    ENTITIES,
    LISTINGS,
    REVIEW_RECORD_COLUMNS,
    REVIEWS,
    Entity,
)

_SCORE_CATEGORIES = (
    "rating",
    "accuracy",
    "cleanliness",
    "checkin",
    "communication",
    "location",
    "value",
)

# Parsers for numeric and date silver columns, followed by converters for the other columns that are not plain text.
PARSERS = {
    **dict.fromkeys(
        ("listing_id", "host_id", "review_id", "reviewer_id"), sql.identifier
    ),
    **dict.fromkeys(
        ("accommodates", "bedrooms", "beds", "number_of_reviews"), sql.integer
    ),
    **dict.fromkeys(("minimum_nights", "maximum_nights"), sql.integer),
    **dict.fromkeys(
        ("host_since", "first_review", "last_review", "review_date", "calendar_date"),
        sql.day,
    ),
    **dict.fromkeys(("price", "adjusted_price"), sql.money),
    **dict.fromkeys(("host_response_rate", "host_acceptance_rate"), sql.percent),
    **dict.fromkeys(
        (
            "reviews_per_month",
            *[f"review_scores_{category}" for category in _SCORE_CATEGORIES],
        ),
        sql.decimal,
    ),
    **dict.fromkeys(
        ("latitude", "longitude"), lambda expr: sql.decimal(expr, "DECIMAL(21,18)")
    ),
}
_COLUMN_CONVERTERS = {
    **PARSERS,
    **dict.fromkeys(
        ("host_is_superhost", "instant_bookable"),
        "({} IS NOT DISTINCT FROM 't')".format,
    ),
    "available": "({} = 't')".format,
    "host_response_time": "nullif({}, 'N/A')".format,
}


def _build_cast_expressions(entity: Entity, template: str) -> list[str]:
    return [
        f"{_COLUMN_CONVERTERS.get(field.name, str)(template.format(field.source))} AS {field.name}"
        for field in entity.fields
    ]


def build_staging_sql(entity: Entity, source: str) -> str:
    """Build the staging query for a source. Assumes the source has no malformed values."""
    required_filters = [f"raw.{name} IS NOT NULL" for name in entity.not_null]
    required_filters += [f"raw.{name} <> ''" for name in entity.not_empty]
    return f"SELECT {', '.join(_build_cast_expressions(entity, 'raw.{}'))} FROM {source} raw WHERE {' AND '.join(required_filters)}"


def build_lenient_cast_sql(
    entity: Entity, source: str, passthrough_cols: Sequence[str] = ()
) -> str:
    """Build a query that leniently casts a source's columns and drops rows with a null required field."""
    columns = ", ".join(
        [*passthrough_cols, *_build_cast_expressions(entity, "nullif(raw.{}, '')")]
    )
    required_filter = " AND ".join(
        f"{field.name} IS NOT NULL" for field in entity.required
    )
    return f"SELECT * FROM (SELECT {columns} FROM {source} raw) WHERE {required_filter}"


OBJECT_MESSAGES = f"""
    SELECT * FROM (SELECT *, CASE WHEN {sql.is_json_object("payload")} THEN payload END AS body FROM topic_messages)
    WHERE body IS NOT NULL"""


def build_decode_sql(topic: str, columns: Sequence[str]) -> str:
    """Build a query that extracts the given keys as columns from a topic's JSON object messages."""
    select_list = ", ".join(f"body ->> '{name}' AS {name}" for name in columns)
    return f"SELECT partition_no, offset_no, sent_at, {select_list} FROM ({OBJECT_MESSAGES}) WHERE topic = '{topic}'"


def build_typed_messages_sql(entity: Entity) -> str:
    return build_lenient_cast_sql(
        entity,
        f"({build_decode_sql(entity.topic, entity.sources)})",
        ["partition_no", "offset_no", "sent_at"],
    )


def build_max_row_per_key_sql(source: str, keys: str, order_by: Sequence[str]) -> str:
    """Build a query that keeps the maximum row per key by `order_by`. Nulls sort lowest."""
    order_clause = ", ".join(f"{name} DESC NULLS LAST" for name in order_by)
    return f"SELECT * FROM ({source}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1"


def build_pricing_sql(listings: str, extra_keys_sql: str = "") -> str:
    return f"""
        SELECT {extra_keys_sql} neighbourhood, neighbourhood_group, room_type, count(*) AS listing_count,
               {sql.mean("price")} AS avg_price, {sql.quantile("price", 0.5)} AS median_price,
               {sql.mean("review_scores_rating")} AS avg_rating,
               {sql.mean("reviews_per_month")} AS avg_reviews_per_month
        FROM ({listings}) WHERE price > 0 GROUP BY ALL"""


def build_host_performance_sql(listings: str, reviews: str) -> str:
    return f"""
        SELECT host_id, host_name, host_is_superhost, host_response_rate,
               count(DISTINCT listing_id) AS total_listings, CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
               {sql.mean("review_scores_rating")} AS avg_rating, {sql.mean("price")} AS avg_listing_price,
               count(DISTINCT review_id) AS review_count_verified
        FROM ({listings}) LEFT JOIN ({reviews}) USING (listing_id) GROUP BY ALL"""


def build_availability_sql(calendar: str, listings: str) -> str:
    return f"""
        SELECT neighbourhood, neighbourhood_group, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
               count(*) AS total_days, {sql.count_where("available")} AS available_days,
               {sql.percent_where("available")} AS availability_pct, {sql.mean("nights.price")} AS avg_daily_price
        FROM ({calendar}) nights JOIN ({listings}) USING (listing_id) GROUP BY ALL"""


def _build_control_totals_sql(
    sources: dict[Entity, str], rows: str = "ALL", with_bronze: bool = False
) -> str:
    listings, reviews, calendar = (f"FROM {entity.silver_table}" for entity in ENTITIES)
    tables = [
        ("silver", "stg_listings", listings, "price"),
        ("silver", "stg_reviews", reviews, "NULL"),
        ("silver", "stg_calendar", calendar, "price"),
        ("gold", "neighbourhood_pricing", build_pricing_sql(listings), "median_price"),
        (
            "gold",
            "host_performance",
            build_host_performance_sql(listings, reviews),
            "total_reviews",
        ),
        (
            "gold",
            "monthly_availability",
            build_availability_sql(calendar, listings),
            "availability_pct",
        ),
    ]
    if with_bronze:
        tables += [
            ("bronze", entity.bronze_table, f"FROM {source}", "NULL")
            for entity, source in sources.items()
        ]
    silver_ctes = [
        f"{entity.silver_table} AS (SELECT {rows} * FROM ({build_staging_sql(entity, source)}))"
        for entity, source in sources.items()
    ]
    return f"WITH {', '.join(silver_ctes)} " + sql.union_all(
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
                   CAST(sum({column}) AS DECIMAL(28,6)) AS control_total FROM ({query})"""
        for layer, name, query, column in tables
    )


STG_LISTINGS = build_staging_sql(LISTINGS, "listings_raw")
STG_REVIEWS = build_staging_sql(REVIEWS, "reviews_raw")
STG_CALENDAR = build_staging_sql(CALENDAR, "calendar_raw")

_SCRAPED_LISTINGS = build_lenient_cast_sql(
    LISTINGS, "listings_raw", [f"{sql.day('last_scraped')} AS scraped"]
)
CLEAN_LISTINGS = f"""
    SELECT * EXCLUDE (scraped)
    FROM ({build_max_row_per_key_sql(_SCRAPED_LISTINGS, "listing_id", ["scraped", *LISTINGS.columns])})"""
CLEAN_REVIEWS = build_max_row_per_key_sql(
    build_lenient_cast_sql(REVIEWS, "reviews_raw"), "review_id", REVIEWS.columns
)
CLEAN_CALENDAR = build_max_row_per_key_sql(
    build_lenient_cast_sql(CALENDAR, "calendar_raw"),
    "listing_id, calendar_date",
    CALENDAR.columns,
)

NEIGHBOURHOOD_PRICING = build_pricing_sql(STG_LISTINGS)
HOST_PERFORMANCE = build_host_performance_sql(STG_LISTINGS, STG_REVIEWS)
MONTHLY_AVAILABILITY = build_availability_sql(STG_CALENDAR, STG_LISTINGS)

HOST_PERFORMANCE_PER_LISTING = f"""
    SELECT once.* REPLACE (joined.review_count_verified AS review_count_verified)
    FROM ({build_host_performance_sql(STG_LISTINGS, f"FROM ({STG_REVIEWS}) WHERE false")}) once JOIN ({HOST_PERFORMANCE}) joined
      ON (once.host_id, once.host_name, once.host_is_superhost, once.host_response_rate) IS NOT DISTINCT FROM
         (joined.host_id, joined.host_name, joined.host_is_superhost, joined.host_response_rate)"""

TOP_NEIGHBOURHOODS = f"""
    SELECT CAST(row_number() OVER (ORDER BY median_price DESC, neighbourhood, neighbourhood_group) AS INTEGER)
               AS rank_no, neighbourhood, median_price, avg_rating, listing_count
    FROM ({NEIGHBOURHOOD_PRICING}) WHERE room_type = 'Entire home/apt' QUALIFY rank_no <= 10"""

EXPORTED_PRICING = f"""
    SELECT row_number() OVER (ORDER BY mart.neighbourhood_group, mart.neighbourhood, mart.room_type) AS record_no,
           nullif(CAST(COLUMNS(mart.*) AS VARCHAR), '')
    FROM ({NEIGHBOURHOOD_PRICING}) mart"""

_RAW_TABLES = {entity: entity.bronze_table for entity in ENTITIES}
REFRESH_TOTALS = _build_control_totals_sql(_RAW_TABLES)
DEDUPLICATED_TOTALS = _build_control_totals_sql(_RAW_TABLES, rows="DISTINCT")


def _build_split_files_sql(files: str) -> str:
    """Build a query that parses each delivered CSV file into a list of records, each a list of unquoted fields."""
    return rf"""
        SELECT file_id, folder, file_name,
               [[CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                 FOR field IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*")+|[^,]*),', 1)]
                FOR line IN regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+') IF line <> chr(13)] AS records
        FROM {files} WHERE file_name IN ('listings.csv', 'reviews.csv', 'calendar.csv')"""


def _build_records_sql(files: str) -> str:
    return f"SELECT file_name, records[1] AS header, unnest(records[2:]) AS fields FROM ({_build_split_files_sql(files)})"


SPLIT_FILES = _build_split_files_sql("snapshot_files")
_FILE_RECORDS = _build_records_sql("snapshot_files")
_FILE_CELLS = f"""
    SELECT file_name, unnest(header) AS name, nullif(unnest(fields[:len(header)]), '') AS value
    FROM ({_FILE_RECORDS})"""


def build_file_records_sql(
    entity: Entity,
    columns: Sequence[str],
    template: str = "coalesce({}, '')",
    files: str = "snapshot_files",
) -> str:
    """Build a query that reads the records in an entity's files, applying the SQL `template` to each field."""
    fields = {name: f"fields[list_position(header, '{name}')]" for name in columns}
    select_list = ", ".join(
        f"{template.format(field)} AS {name}" for name, field in fields.items()
    )
    return f"SELECT {select_list} FROM ({_build_records_sql(files)}) WHERE file_name = '{entity.file_name}'"


REVIEW_FILE_RECORDS = build_file_records_sql(REVIEWS, REVIEW_RECORD_COLUMNS)

LANDING_REPORT = f"""
    SELECT file_id, folder, file_name, if(file_name = 'listings.csv', 'skipped', 'landed') AS action,
           greatest(len(records) - 1, 0) AS record_count
    FROM ({SPLIT_FILES})"""

FILE_LOAD_SUMMARY = f"""
    WITH names AS (SELECT DISTINCT file_name, unnest(records[1]) AS name FROM ({SPLIT_FILES})),
         sizes AS (SELECT file_name, CAST(sum(len(records[2:])) AS BIGINT) AS row_count FROM ({SPLIT_FILES}) GROUP BY 1)
    SELECT replace(file_name, '.csv', '_raw') AS table_name, name AS column_name, row_count,
           row_count - count(value) AS null_count, CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS total_chars
    FROM names JOIN sizes USING (file_name) LEFT JOIN ({_FILE_CELLS}) USING (file_name, name)
    GROUP BY file_name, name, row_count"""

PUBLISHED_FIELDS = f"""
    SELECT replace(file_name, '.csv', '') AS topic, name AS field_name, count(*) AS message_count,
           count(*) - count(value) AS empty_count,
           CAST(coalesce(sum(length({sql.to_single_line("value")})), 0) AS BIGINT) AS total_chars
    FROM ({_FILE_CELLS}) GROUP BY ALL"""

DAILY_REFRESH_TOTALS = _build_control_totals_sql(
    {
        entity: f"({build_file_records_sql(entity, entity.sources, sql.to_single_line('{}'))})"
        for entity in ENTITIES
    },
    with_bronze=True,
)


def build_snapshot_totals_sql(run_no: int) -> str:
    """Build the control totals query over the latest file versions of the latest snapshot, as of run `run_no`."""
    latest_files = f"""(
        FROM (SELECT *, DATE '2025-12-09' AS snapshot_date, 1 AS run_no FROM snapshot_files
              UNION ALL BY NAME
              SELECT *, 1 + dense_rank() OVER (ORDER BY delivered_at) AS run_no FROM snapshot_deliveries)
        WHERE run_no <= {run_no} AND file_name IN ('listings.csv', 'reviews.csv', 'calendar.csv')
        QUALIFY snapshot_date = max(snapshot_date) OVER ()
            AND (run_no, file_id) = max((run_no, file_id)) OVER (PARTITION BY snapshot_date, folder, file_name))"""
    tables = {
        entity: build_file_records_sql(
            entity, entity.sources, "nullif({}, '')", latest_files
        )
        for entity in ENTITIES
    }
    return _build_control_totals_sql(
        {entity: f"({query})" for entity, query in tables.items()}, with_bronze=True
    )


ALL_MARTS = f"""
    SELECT 'neighbourhood_pricing' AS table_name, * FROM ({NEIGHBOURHOOD_PRICING})
    UNION ALL BY NAME SELECT 'host_performance' AS table_name, * FROM ({HOST_PERFORMANCE})
    UNION ALL BY NAME SELECT 'monthly_availability' AS table_name, * FROM ({MONTHLY_AVAILABILITY})"""

BATCH_AVAILABILITY = build_availability_sql(
    *[
        build_staging_sql(entity, f"({build_file_records_sql(entity, entity.sources)})")
        for entity in (CALENDAR, LISTINGS)
    ]
)

FIRST_MESSAGE_COLUMNS = """
    SELECT topic, CAST(generate_subscripts(names, 1) AS INTEGER) AS column_no, unnest(names) AS column_name
    FROM (SELECT topic, json_keys(arg_min(payload, (partition_no, offset_no))) AS names
          FROM topic_messages WHERE topic IN ('listings', 'reviews', 'calendar') GROUP BY topic)"""

_TOPIC_CELLS = f"""
    SELECT topic, partition_no, offset_no, column_name, column_no, {sql.to_single_line("body ->> column_name")} AS value
    FROM ({OBJECT_MESSAGES}) JOIN ({FIRST_MESSAGE_COLUMNS}) USING (topic)"""

TOPIC_LOAD_SUMMARY = f"""
    SELECT topic || '_raw' AS table_name, column_name, column_no, count(*) AS row_count,
           count(*) - count(value) AS null_count, CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS total_chars
    FROM ({_TOPIC_CELLS}) GROUP BY ALL"""

_TOPIC_LISTINGS = f"""(
    SELECT {", ".join(f"max(value) FILTER (column_name = '{name}') AS {name}" for name in LISTINGS.sources)}
    FROM ({_TOPIC_CELLS}) WHERE topic = 'listings' GROUP BY partition_no, offset_no)"""
TOPIC_PRICING = build_pricing_sql(build_staging_sql(LISTINGS, _TOPIC_LISTINGS))

DECODED_REVIEWS = f"""
    SELECT partition_no, offset_no, {", ".join(f"{sql.to_single_line(name)} AS {name}" for name in REVIEW_RECORD_COLUMNS)}
    FROM ({build_decode_sql("reviews", REVIEW_RECORD_COLUMNS)})"""
