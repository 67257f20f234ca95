"""DuckDB SQL equivalents of the archive and merge jobs, run against the raw tables."""

from nightledger.plans import duckdb_sql as plans
from nightledger.plans.entities import CALENDAR, LISTINGS, REVIEWS
from nightledger.quality.duckdb_sql import (
    MALFORMED_ARCHIVE_VALUES,
    METRIC_COUNTS,
    METRIC_THRESHOLDS,
)

CLEAN_ARCHIVE = plans.build_max_row_per_key_sql(
    plans.build_lenient_cast_sql(
        LISTINGS, "listing_archive", ["snapshot_date", "loaded_at"]
    ),
    "snapshot_date, listing_id",
    ["loaded_at", *LISTINGS.columns],
)

# `snapshots` numbers the snapshot dates in order, and `archive` adds that number to each row.
_NUMBERED_SNAPSHOT_CTES = f"""
    WITH archive AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS n FROM ({CLEAN_ARCHIVE})),
         snapshots AS (SELECT DISTINCT n, snapshot_date FROM archive)"""

LAST_KNOWN_LISTINGS = f"""
    SELECT listing_id, min(snapshot_date) OVER (PARTITION BY listing_id) AS first_snapshot,
           snapshot_date AS last_snapshot, host_id, neighbourhood, room_type, price, minimum_nights, number_of_reviews
    FROM ({CLEAN_ARCHIVE}) QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY listing_id)"""

LISTING_HISTORY = f"""{_NUMBERED_SNAPSHOT_CTES},
    runs AS (
        SELECT *, n - row_number() OVER (PARTITION BY listing_id, price, room_type, minimum_nights, host_is_superhost
                                         ORDER BY n) AS run FROM archive),
    versions AS (
        SELECT listing_id, price, room_type, minimum_nights, host_is_superhost, run,
               min(snapshot_date) AS valid_from, max(n) + 1 AS n FROM runs GROUP BY ALL)
    SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY valid_from) AS INTEGER) AS version_no,
           valid_from, snapshot_date AS valid_to, price, room_type, minimum_nights, host_is_superhost
    FROM versions LEFT JOIN snapshots USING (n)"""

SNAPSHOT_CHURN = f"""{_NUMBERED_SNAPSHOT_CTES}
    SELECT snapshots.snapshot_date, if(later.n IS NULL, earlier.neighbourhood, later.neighbourhood) AS neighbourhood,
           count(*) FILTER (earlier.n IS NULL) AS added, count(*) FILTER (later.n IS NULL) AS removed,
           count(earlier.n + later.n) AS kept, count(*) FILTER (earlier.price <> later.price) AS repriced
    FROM archive later FULL JOIN archive earlier ON later.listing_id = earlier.listing_id AND later.n = earlier.n + 1
    JOIN snapshots ON snapshots.n = coalesce(later.n, earlier.n + 1) WHERE snapshots.n > 1 GROUP BY ALL"""

SAME_LISTING_PRICE_INDEX = f"""{_NUMBERED_SNAPSHOT_CTES},
    offers AS (SELECT * REPLACE (CASE WHEN price > 0 AND price <= 10000 THEN price END AS price) FROM archive),
    links AS (
        SELECT later.neighbourhood, later.snapshot_date, count(later.price / earlier.price) AS matched_listings,
               coalesce(geomean(later.price / earlier.price), 1) AS price_ratio
        FROM offers later LEFT JOIN offers earlier ON later.listing_id = earlier.listing_id
             AND later.neighbourhood = earlier.neighbourhood AND later.n = earlier.n + 1
        WHERE later.neighbourhood IS NOT NULL GROUP BY ALL)
    SELECT *, 100 * product(price_ratio) OVER (PARTITION BY neighbourhood ORDER BY snapshot_date) AS price_index
    FROM links"""

REVIEWS_WITH_LISTING_AS_OF = f"""
    SELECT review_id, reviews.listing_id, review_date, snapshot_date, price, room_type, host_is_superhost
    FROM ({plans.CLEAN_REVIEWS}) reviews ASOF LEFT JOIN ({CLEAN_ARCHIVE}) archive
      ON reviews.listing_id = archive.listing_id AND review_date >= snapshot_date"""

_SNAPSHOT_MART_CTES = f"{_NUMBERED_SNAPSHOT_CTES}, marts AS ({plans.build_pricing_sql('FROM archive', 'n, snapshot_date,')})"

PRICING_HISTORY = f"""{_SNAPSHOT_MART_CTES}
    SELECT later.* EXCLUDE (n), CAST(later.median_price - earlier.median_price AS DECIMAL(18,2)) AS median_change
    FROM marts later LEFT JOIN marts earlier ON later.n = earlier.n + 1
     AND (later.neighbourhood, later.neighbourhood_group, later.room_type) IS NOT DISTINCT FROM
         (earlier.neighbourhood, earlier.neighbourhood_group, earlier.room_type)"""

_FAILED_METRICS = ", ".join(
    f"CASE WHEN 100 * {METRIC_COUNTS[metric]} < {threshold} * count(*) THEN '{metric}' END"
    for metric, threshold in METRIC_THRESHOLDS.items()
)
PUBLICATION_VERDICTS = f"""{_SNAPSHOT_MART_CTES},
    audits AS (SELECT n, count(*) AS size, concat_ws(',', {_FAILED_METRICS}) AS failed FROM marts GROUP BY n)
    SELECT snapshot_date, coalesce(size, 0) AS mart_rows,
           coalesce(failed, 'completeness,uniqueness,validity') AS failed_metrics, failed_metrics = '' AS published,
           max(snapshot_date) FILTER (failed = '') OVER (ORDER BY n) AS live_snapshot
    FROM snapshots LEFT JOIN audits USING (n)"""

REBUILD_ATTEMPTS = f"""
    WITH attempts AS (
        SELECT snapshot_date,
               snapshot_date NOT IN (SELECT snapshot_date FROM ({MALFORMED_ARCHIVE_VALUES})) AS succeeded,
               count(*) FILTER (id <> '') AS size
        FROM listing_archive GROUP BY snapshot_date)
    SELECT attempts.snapshot_date, attempts.succeeded, good.snapshot_date AS serving_snapshot, good.size AS serving_rows
    FROM attempts ASOF LEFT JOIN (FROM attempts WHERE succeeded) good ON attempts.snapshot_date >= good.snapshot_date"""

MERGED_REVIEWS = f"""
    SELECT {", ".join(REVIEWS.columns)}, if(sent_at IS NULL, 'snapshot', 'topic') AS origin
    FROM (({plans.CLEAN_REVIEWS}) UNION ALL BY NAME ({plans.build_typed_messages_sql(REVIEWS)}))
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY sent_at NULLS FIRST, partition_no, offset_no) = 1"""

_ALL_NIGHTS = f"({plans.CLEAN_CALENDAR}) UNION ALL BY NAME ({plans.build_typed_messages_sql(CALENDAR)})"
UPDATED_CALENDAR = f"""
    SELECT {", ".join(CALENDAR.columns)}, sent_at AS updated_at
    FROM ({plans.build_max_row_per_key_sql(_ALL_NIGHTS, "listing_id, calendar_date", ["sent_at", "partition_no", "offset_no"])})"""

_VERSION_ROW_COUNTS = f"""
    SELECT layer, snapshot_date, count(*) AS size
    FROM (SELECT 'bronze' AS layer, snapshot_date FROM listing_archive
          UNION ALL SELECT 'silver', snapshot_date FROM ({CLEAN_ARCHIVE})
          UNION ALL SELECT 'gold', snapshot_date FROM ({plans.build_pricing_sql(CLEAN_ARCHIVE, "snapshot_date,")}))
    GROUP BY ALL"""

ROWS_AFTER_VACUUM = f"""
    WITH copies AS (
        SELECT *, unnest(['bronze', 'silver', 'gold']) AS layer
        FROM (SELECT DISTINCT snapshot_date, dense_rank() OVER (ORDER BY snapshot_date DESC) - 1 AS age,
                     unnest([0, 1]) AS spared FROM listing_archive))
    SELECT spared, layer, CAST(coalesce(sum(size) FILTER (age = 0), 0) AS BIGINT) AS row_count,
           CAST(coalesce(sum(size) FILTER (age <= spared), 0) AS BIGINT) AS stored_rows,
           CAST(coalesce(sum(size) FILTER (least(age, 2) = spared + 1), 0) AS BIGINT) AS freed_rows
    FROM copies LEFT JOIN ({_VERSION_ROW_COUNTS}) USING (layer, snapshot_date) GROUP BY spared, layer"""
