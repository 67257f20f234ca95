"""DuckDB reference queries over the raw tables for the exact market analyses."""

from nightledger.analytics.prices import PRICE_FACTORS
from nightledger.functions import duckdb_sql as sql
from nightledger.plans.duckdb_sql import CLEAN_CALENDAR, CLEAN_LISTINGS, CLEAN_REVIEWS

_CLEAN_CTES = f"""
    WITH RECURSIVE listings AS ({CLEAN_LISTINGS}), reviews AS ({CLEAN_REVIEWS}),
        calendar AS (SELECT *, CAST(date_trunc('month', calendar_date) AS DATE) AS month FROM ({CLEAN_CALENDAR}))"""

LISTING_DAY_FACTS = f"""{_CLEAN_CTES}
    SELECT listing_id, calendar_date, month, host_id, neighbourhood, room_type, available,
           CASE WHEN adjusted_price > 0 THEN adjusted_price WHEN calendar.price > 0 THEN calendar.price
                WHEN listings.price > 0 THEN listings.price END AS nightly_price,
           CASE WHEN adjusted_price > 0 THEN 'adjusted' WHEN calendar.price > 0 THEN 'calendar'
                WHEN listings.price > 0 THEN 'listing' END AS price_source
    FROM calendar JOIN listings USING (listing_id)"""

OPEN_STRETCHES = f"""{_CLEAN_CTES},
    marked AS (
        SELECT *, if(lag(calendar_date) OVER own IS DISTINCT FROM calendar_date - 1, calendar_date, NULL) AS start
        FROM calendar WHERE available WINDOW own AS (PARTITION BY listing_id ORDER BY calendar_date))
    SELECT listing_id, first_night, max(calendar_date) AS last_night, CAST(count(*) AS INTEGER) AS nights,
           first(minimum_nights ORDER BY calendar_date) AS minimum_nights,
           coalesce(first(minimum_nights ORDER BY calendar_date) <= count(*), true) AS bookable,
           CASE WHEN bool_and(price IS NOT NULL) THEN CAST(round(sum(price), 2) AS DECIMAL(18,2)) END AS total_price
    FROM (SELECT *, max(start) OVER (PARTITION BY listing_id ORDER BY calendar_date) AS first_night FROM marked)
    GROUP BY listing_id, first_night"""


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM listings own WHERE own.host_id = listings.host_id AND {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1) AS {column}"""


HOST_DIRECTORY = f"""{_CLEAN_CTES}
    SELECT host_id, {_mode_sql("host_name")}, min(host_since) AS host_since, {_mode_sql("host_is_superhost")},
           {_mode_sql("host_response_rate")}, count(*) AS listing_count,
           count(DISTINCT neighbourhood) AS neighbourhood_count,
           count(DISTINCT (host_name, host_is_superhost, host_response_rate)) AS variant_count
    FROM listings WHERE host_id IS NOT NULL GROUP BY host_id"""

HOST_CONCENTRATION = f"""{_CLEAN_CTES},
    held AS (
        SELECT neighbourhood, host_id, count(*) OVER (PARTITION BY host_id) AS anywhere,
               count(*) OVER (PARTITION BY neighbourhood, host_id) / count(*) OVER (PARTITION BY neighbourhood) AS here
        FROM listings WHERE host_id IS NOT NULL)
    SELECT neighbourhood, count(*) AS listing_count, count(DISTINCT host_id) AS host_count,
           count(*) FILTER (anywhere > 1) / count(*) AS multi_listing_share,
           first(host_id ORDER BY here DESC, host_id) AS top_host_id, max(here) AS top_host_share,
           avg(here) AS concentration
    FROM held GROUP BY neighbourhood"""

HOST_MONTHLY_REVENUE = f"""
    SELECT host_id, month, count(DISTINCT listing_id) AS listing_count, count(*) AS nights,
           count(*) FILTER (NOT available) AS blocked_nights, {sql.percent_where("NOT available")} AS occupancy_pct,
           CAST(round(coalesce(sum(nightly_price) FILTER (NOT available), 0), 2) AS DECIMAL(18,2)) AS estimated_revenue,
           count(*) FILTER (NOT available AND nightly_price IS NULL) AS unpriced_nights
    FROM ({LISTING_DAY_FACTS}) WHERE host_id IS NOT NULL AND available IS NOT NULL GROUP BY ALL"""

HOST_REVIEW_RINGS = f"""{_CLEAN_CTES},
    reviewed AS (SELECT reviewer_id, host_id FROM reviews JOIN listings USING (listing_id)
                 WHERE reviewer_id <> host_id),
    partners(host_id, partner) AS (FROM reviewed INTERSECT SELECT host_id, reviewer_id FROM reviewed),
    linked(host_id, partner) AS (
        FROM partners UNION
        SELECT linked.host_id, partners.partner FROM linked JOIN partners ON linked.partner = partners.host_id)
    SELECT host_id, (SELECT count(*) FROM partners WHERE partners.host_id = linked.host_id) AS partner_count,
           min(partner) AS ring_id, count(*) AS ring_size
    FROM linked GROUP BY host_id"""

PRICING_ROLLUP = f"""{_CLEAN_CTES}
    SELECT ['neighbourhood', 'group', 'market'][1 + grouping(neighbourhood) + grouping(neighbourhood_group)]
               AS area_level,
           grouping(room_type) = 1 AS all_room_types, neighbourhood_group, neighbourhood, room_type,
           count(*) AS listing_count, {sql.mean("price")} AS avg_price, {sql.quantile("price", 0.25)} AS p25_price,
           {sql.quantile("price", 0.5)} AS median_price, {sql.quantile("price", 0.75)} AS p75_price
    FROM listings WHERE price > 0
    GROUP BY ROLLUP (neighbourhood_group, neighbourhood), ROLLUP (room_type) HAVING count(*) > 0"""


def _average_rank_sql(column: str) -> str:
    partition_by = "PARTITION BY room_type, factor, value IS NULL"
    return f"rank() OVER ({partition_by} ORDER BY {column}) + (count(*) OVER ({partition_by}, {column}) - 1) / 2"


_FACTOR_VALUES = sql.union_all(
    f"SELECT room_type, '{name}' AS factor, price, {name} AS value FROM listings"
    for name in PRICE_FACTORS
)
PRICE_FACTOR_CORRELATIONS = f"""{_CLEAN_CTES}
    SELECT room_type, factor, count(value) AS pair_count,
           round(nullif(corr(price_rank, value_rank) FILTER (value IS NOT NULL), 'NaN'), 9) AS rank_correlation
    FROM (SELECT *, {_average_rank_sql("price")} AS price_rank, {_average_rank_sql("value")} AS value_rank
          FROM ({_FACTOR_VALUES}) WHERE price > 0 AND room_type IS NOT NULL)
    GROUP BY ALL"""

AMENITY_PRICE_PREMIUM = f"""{_CLEAN_CTES},
    items AS (
        SELECT {sql.identifier("id")} AS listing_id,
               unnest(json_extract(CASE WHEN json_valid(amenities) THEN amenities END, '$[*]')) AS item
        FROM listings_raw),
    offered AS (SELECT DISTINCT listing_id, lower(trim(item ->> '$', ' ')) AS amenity
                FROM items WHERE json_type(item) = 'VARCHAR'),
    relative AS (
        SELECT listing_id, price / exp(avg(ln(price)) OVER (PARTITION BY neighbourhood, room_type)) AS ratio
        FROM listings WHERE price > 0 AND price <= 10000)
    SELECT amenity, count(*) AS listing_count, geomean(ratio) AS price_ratio
    FROM offered JOIN relative USING (listing_id) WHERE amenity <> '' GROUP BY amenity"""

PRICE_SEASONALITY = f"""{_CLEAN_CTES},
    priced AS (SELECT *, price / avg(price) OVER (PARTITION BY listing_id) AS relative FROM calendar WHERE price > 0)
    SELECT neighbourhood, month, dayname(calendar_date) IN ('Friday', 'Saturday') AS is_weekend, count(*) AS nights,
           {sql.quantile("priced.price", 0.5)} AS median_price, avg(relative) AS relative_price
    FROM priced JOIN listings USING (listing_id) GROUP BY ALL"""

_ACTIVITY_CTES = f"""{_CLEAN_CTES},
    recent AS (SELECT listing_id, count(*) AS recent FROM reviews
               WHERE review_date BETWEEN DATE '2024-09-24' AND DATE '2025-09-23' GROUP BY 1),
    days AS (SELECT listing_id, count(*) AS days, count(available) AS known, count(*) FILTER (available) AS open
             FROM calendar GROUP BY 1),
    activity AS (FROM listings LEFT JOIN recent USING (listing_id) LEFT JOIN days USING (listing_id))"""

SUPERHOST_COMPARISON = f"""{_ACTIVITY_CTES}
    SELECT neighbourhood, host_is_superhost, count(*) AS listing_count, count(DISTINCT host_id) AS host_count,
           {sql.quantile("CASE WHEN price > 0 THEN price END", 0.5)} AS median_price,
           {sql.mean("review_scores_rating")} AS avg_rating, CAST(coalesce(sum(recent), 0) AS BIGINT) AS recent_reviews,
           {sql.rounded_ratio("100 * sum(open)", "sum(days)")} AS availability_pct
    FROM activity GROUP BY ALL"""

NEIGHBOURHOOD_DESIRABILITY = f"""{_ACTIVITY_CTES},
    places AS (
        SELECT neighbourhood, count(*) AS listing_count, {sql.mean("review_scores_location")} AS location_score,
               {sql.rounded_ratio("coalesce(sum(recent), 0)", "count(*)")} AS reviews_per_listing,
               {sql.rounded_ratio("100 * sum(known - open)", "sum(known)")} AS blocked_pct
        FROM activity WHERE neighbourhood IS NOT NULL GROUP BY 1)
    SELECT *, rank() OVER (ORDER BY rank_sum) AS desirability_rank
    FROM (SELECT *, rank() OVER (ORDER BY location_score DESC) + rank() OVER (ORDER BY reviews_per_listing DESC)
                    + rank() OVER (ORDER BY blocked_pct DESC) AS rank_sum FROM places)"""

REVIEW_DEMAND_TREND = f"""{_CLEAN_CTES},
    placed AS (SELECT neighbourhood, CAST(date_trunc('month', review_date) AS DATE) AS month, review_id
               FROM reviews JOIN listings USING (listing_id) WHERE neighbourhood IS NOT NULL),
    months AS (
        SELECT neighbourhood,
               CAST(unnest(generate_series(min(month), (SELECT max(month) FROM placed), INTERVAL 1 MONTH)) AS DATE)
                   AS month
        FROM placed GROUP BY neighbourhood),
    series AS (
        SELECT neighbourhood, month, count(review_id) AS review_count,
               lag(count(review_id), 12) OVER (PARTITION BY neighbourhood ORDER BY month) AS earlier
        FROM months LEFT JOIN placed USING (neighbourhood, month) GROUP BY neighbourhood, month)
    SELECT neighbourhood, month, review_count,
           CAST(sum(review_count) OVER (PARTITION BY neighbourhood ORDER BY month ROWS 11 PRECEDING) AS BIGINT)
               AS trailing_year_count,
           {sql.rounded_ratio("100 * (review_count - earlier)", "earlier")} AS growth_pct
    FROM series"""

GUEST_COHORTS = f"""{_CLEAN_CTES},
    guests AS (SELECT reviewer_id, CAST(year(min(review_date)) AS INTEGER) AS cohort_year
               FROM reviews WHERE reviewer_id IS NOT NULL GROUP BY 1),
    sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_year) AS size FROM guests)
    SELECT cohort_year, CAST(year(review_date) - cohort_year AS INTEGER) AS years_since,
           count(DISTINCT reviewer_id) AS active_guests, count(*) AS review_count,
           {sql.rounded_ratio("100 * count(DISTINCT reviewer_id)", "max(size)")} AS retention_pct
    FROM reviews JOIN sized USING (reviewer_id) GROUP BY ALL"""
