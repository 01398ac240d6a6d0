"""DuckDB reference queries over the archive. Tests compare their results with the streaming jobs' final tables."""

from shopsignal.assistant.sql import CART_ADDITIONS, SIGNED_IN_OFFERS
from shopsignal.browsing.sql import (
    ENRICHED_COLUMNS,
    EVENTS_WITH_VISIT_NUMBERS,
    LATEST_EVENTS,
)
from shopsignal.catalog.sql import VERSION_TIMES, VERSIONED_PRODUCTS
from shopsignal.interest.sql import RANKED_INTEREST
from shopsignal.search.sql import PRODUCT_PAIR_SCORES, VALID_PRODUCT_VECTORS
from shopsignal.sources.sql import CSV_RECORDS, TIMED_EVENTS

LANDED_CSV_EVENTS = f"""
SELECT f[1] AS event_id, f[2] AS customer_id, f[3] AS session_id, f[4] AS event_type, f[5] AS product_id,
       f[6] AS category, f[7] AS event_time,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN try_cast(f[8] AS INT) END AS duration_seconds,
       file_name AS source_file
FROM ({CSV_RECORDS}) WHERE file_name GLOB 'clickstream_events*.csv'
"""

LANDED_JSON_EVENTS = """
SELECT j ->> 'event_id' AS event_id, j ->> 'customer_id' AS customer_id, j ->> 'session_id' AS session_id,
       j ->> 'event_type' AS event_type, j ->> 'product_id' AS product_id, j ->> 'category' AS category,
       j ->> 'timestamp' AS event_time, try_cast(j ->> 'duration_seconds' AS INT) AS duration_seconds,
       file_name AS source_file
FROM (SELECT file_name, CASE WHEN json_valid(line_text) THEN line_text END AS j FROM landing_lines)
WHERE file_name GLOB 'clickstream_events*.jsonl' AND json_type(j) = 'OBJECT'
  AND (coalesce(json_type(j, 'duration_seconds'), 'NULL') = 'NULL'
       OR json_type(j, 'duration_seconds') LIKE '%BIGINT' AND duration_seconds IS NOT NULL)
"""

EVENTS_ENRICHED_AS_LANDED = f"""
SELECT {ENRICHED_COLUMNS}, catalog_at
FROM (SELECT *, (SELECT max(uploaded_at) FROM ({VERSION_TIMES}) WHERE uploaded_at <= landed_at) AS catalog_at
      FROM ({TIMED_EVENTS})) e
LEFT JOIN ({VERSIONED_PRODUCTS}) p ON p.product_id = e.product_id AND p.uploaded_at IS NOT DISTINCT FROM catalog_at
"""

DEDUPLICATED_EVENTS = """
SELECT * FROM clickstream_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, customer_id, session_id, event_type,
                           product_id, category, event_time, duration_seconds) = 1
"""

SIGNED_IN_INTEREST = (
    f"SELECT * EXCLUDE (rank) FROM ({RANKED_INTEREST}) WHERE customer_id IS NOT NULL"
)

LATEST_RAW_EVENTS = f"""
SELECT customer_id, position, event_id, event_type, product_id, category, event_timestamp FROM ({LATEST_EVENTS})
"""

VISITS = f"""
SELECT customer_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds
FROM ({EVENTS_WITH_VISIT_NUMBERS}) GROUP BY customer_id, session_no
"""

SLIDING_TRAFFIC = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'add_to_cart') AS cart_adds
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM ({TIMED_EVENTS}) WHERE event_timestamp BETWEEN landed_at - INTERVAL 48 HOUR AND landed_at)
GROUP BY window_start, category
"""

SESSION_SUGGESTIONS = f"""
WITH nearest AS (
  SELECT product_id, arg_min(other, (-score, other), 5) AS others FROM ({PRODUCT_PAIR_SCORES}) GROUP BY product_id)
SELECT session_id, product_id AS anchor_id, event_timestamp AS anchor_at, coalesce(others, []) AS suggestions
FROM ({TIMED_EVENTS}) SEMI JOIN ({VALID_PRODUCT_VECTORS}) USING (product_id) LEFT JOIN nearest USING (product_id)
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, product_id) = 1
"""

OFFERS_CARTED_WITHIN_AN_HOUR = f"""
SELECT reply_id, event_id, product_id, carted_at, customer_id, served_at, position
FROM ({SIGNED_IN_OFFERS}) JOIN ({CART_ADDITIONS}) USING (customer_id, product_id)
WHERE carted_at BETWEEN served_at AND served_at + INTERVAL 1 HOUR
"""

REPAIRED_EVENTS = f"""
WITH listings AS (
  FROM (FROM products_catalog UNION ALL BY NAME FROM catalog_uploads)
  QUALIFY row_number() OVER (PARTITION BY product_id
                             ORDER BY uploaded_at NULLS FIRST, product_name, category, subcategory, brand, price) = 1)
SELECT {ENRICHED_COLUMNS}, uploaded_at AS repaired_at FROM ({TIMED_EVENTS}) e LEFT JOIN listings USING (product_id)
"""

WISHLIST_REMINDERS = f"""
WITH wishes AS (
  SELECT customer_id, product_id, event_timestamp AS wished_at,
         greatest(min(landed_at), event_timestamp + INTERVAL 24 HOUR) AS due_at
  FROM ({TIMED_EVENTS})
  WHERE event_type = 'wishlist' AND customer_id || product_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY customer_id, product_id, event_timestamp)
SELECT customer_id, product_id, wished_at, reminded_at
FROM wishes w ASOF JOIN (SELECT DISTINCT landed_at AS reminded_at FROM clickstream_events) ON due_at <= reminded_at
WHERE NOT EXISTS (
  FROM ({TIMED_EVENTS}) c WHERE event_type = 'add_to_cart' AND c.customer_id = w.customer_id
  AND c.product_id = w.product_id AND event_timestamp >= wished_at AND landed_at <= reminded_at)
"""
