"""DuckDB reference queries over the archive tables, used in tests to verify the clickstream reports."""

from shopsignal.sources.sql import TIMED_EVENTS

ENRICHED_COLUMNS = """
event_id, customer_id, event_type, e.product_id, product_name, e.category, subcategory, brand, price,
event_timestamp, duration_seconds, session_id
"""

SCORED_ENRICHED_EVENTS = f"""
SELECT {ENRICHED_COLUMNS}, points / 60 AS intent_score
FROM ({TIMED_EVENTS}) e LEFT JOIN products_catalog p USING (product_id)
"""

ENRICHED_EVENTS = f"SELECT * EXCLUDE (intent_score) FROM ({SCORED_ENRICHED_EVENTS})"

LATEST_EVENTS = f"""
SELECT *, row_number() OVER (PARTITION BY customer_id
                             ORDER BY event_timestamp DESC, event_id DESC, event_type, product_id, category
                            )::INT AS position
FROM ({ENRICHED_EVENTS})
WHERE customer_id IS NOT NULL AND event_timestamp >= TIMESTAMP '2024-01-29'
QUALIFY position <= 20
"""

RECENT_ACTIVITY = f"""
SELECT customer_id, position, event_type, product_id, product_name, category, subcategory, brand, price,
       event_timestamp
FROM ({LATEST_EVENTS})
"""

RECENT_BRANDS_AND_STYLES = f"""
WITH seen AS (
  SELECT customer_id,
         coalesce(list(brand ORDER BY position) FILTER (brand <> ''), []) AS b,
         coalesce(list(subcategory ORDER BY position) FILTER (subcategory <> ''), []) AS s
  FROM ({RECENT_ACTIVITY}) WHERE position <= 10 GROUP BY customer_id)
SELECT customer_id,
       list_filter(b, lambda x, i: list_position(b, x) = i)[:5] AS brands,
       list_filter(s, lambda x, i: list_position(s, x) = i)[:5] AS styles
FROM seen
"""

EVENTS_WITH_VISIT_NUMBERS = f"""
WITH gaps AS (
  SELECT *, epoch(event_timestamp - lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp))
            AS silence
  FROM ({TIMED_EVENTS}) WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL)
SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS session_no
FROM gaps
"""

SESSIONS_BY_INACTIVITY = f"""
SELECT event_id, customer_id, event_timestamp, session_no, printf('s_%s_%04d', customer_id, session_no) AS session_label
FROM ({EVENTS_WITH_VISIT_NUMBERS})
"""

SESSIONS_BY_CART = f"""
SELECT customer_id, event_timestamp, event_id, event_type,
       count(DISTINCT (event_timestamp, event_id)) FILTER (event_type = 'add_to_cart')
         OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id, event_type NULLS FIRST)
         - (event_type IS NOT DISTINCT FROM 'add_to_cart')::INT AS session_no,
       printf('s_%s_%04d', customer_id, session_no) AS session_label
FROM ({TIMED_EVENTS}) WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

STITCHED_JOURNEYS = f"""
WITH timed AS MATERIALIZED ({TIMED_EVENTS}),
credited AS (
  SELECT *, customer_id AS shopper_id FROM timed WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT *, (SELECT arg_min(customer_id, (event_timestamp, customer_id)) FROM timed
             WHERE customer_id IS NOT NULL AND session_id = e.session_id AND event_timestamp >= e.event_timestamp)
  FROM timed e WHERE customer_id IS NULL)
SELECT event_id, session_id, customer_id, shopper_id, customer_id IS NULL AND shopper_id IS NOT NULL AS stitched,
       CASE WHEN shopper_id IS NOT NULL AND event_timestamp IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY shopper_id ORDER BY event_timestamp) END AS step_no,
       event_type, product_id, category, event_timestamp, duration_seconds
FROM credited
"""

SESSION_SUMMARIES = f"""
SELECT session_id, min(customer_id) AS customer_id, min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at, count(*) AS event_count, count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds, sum(points) / 60 AS intent_score
FROM ({TIMED_EVENTS}) WHERE session_id IS NOT NULL GROUP BY session_id
"""

CATEGORY_FUNNEL = f"""
WITH views AS (
  SELECT *, min(event_timestamp) FILTER (event_type = 'view') OVER (PARTITION BY session_id, category) AS viewed_at
  FROM ({TIMED_EVENTS}) WHERE session_id IS NOT NULL AND category IS NOT NULL),
clicks AS (
  SELECT *, min(event_timestamp) FILTER (event_type = 'click' AND event_timestamp >= viewed_at)
              OVER (PARTITION BY session_id, category) AS clicked_at
  FROM views WHERE viewed_at IS NOT NULL)
SELECT category, count(DISTINCT session_id) AS viewed,
       count(DISTINCT session_id) FILTER (clicked_at IS NOT NULL) AS clicked,
       count(DISTINCT session_id) FILTER (event_type = 'add_to_cart' AND event_timestamp >= clicked_at) AS carted,
       clicked / viewed AS click_rate, carted / nullif(clicked, 0) AS cart_rate
FROM clicks GROUP BY category
"""

VIOLATIONS_PER_DAY = f"""
WITH counts AS (
  SELECT landed_at::DATE AS landed_day, count(*) AS row_count,
         count(*) FILTER (customer_id IS NULL) AS no_customer,
         count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customer_profiles)) AS unknown_customer,
         count(e.product_id) - count(p.product_id) AS unknown_product,
         count(*) - count(*) FILTER (event_type IN ('view', 'click', 'add_to_cart', 'wishlist', 'search'))
           AS unknown_type,
         count(*) - count(e.category) AS no_category,
         count(*) FILTER (e.category <> p.category) AS category_mismatch,
         count(*) - count(event_timestamp) AS bad_time,
         count(*) FILTER (event_type = 'view' AND (duration_seconds IS NULL OR duration_seconds < 0)) AS bad_duration,
         count(*) FILTER (copies > 1) AS repeated_id
  FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM ({TIMED_EVENTS})) e
  LEFT JOIN products_catalog p ON p.product_id = e.product_id
  GROUP BY 1)
SELECT landed_day, rule, row_count, failed_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (landed_day, row_count)) INTO NAME rule VALUE failed_rows)
"""

LATENESS_BUCKETS = f"""
WITH delays AS (SELECT *, floor(epoch(landed_at) - epoch(event_timestamp))::BIGINT AS delay FROM ({TIMED_EVENTS})),
bands AS (
  SELECT landed_at::DATE AS landed_day,
         CASE WHEN delay > 172800 THEN 'later' WHEN delay > 3600 THEN 'within_48h' WHEN delay >= 0 THEN 'within_1h'
              WHEN delay < 0 THEN 'future' ELSE 'no_time' END AS band,
         count(*) AS row_count, count(DISTINCT customer_id) AS customers, max(delay) AS max_delay_seconds
  FROM delays GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY landed_day) AS day_share FROM bands
"""

# Exact baselines for the sketch estimates.
EXACT_SHOPPER_REACH = f"""
SELECT brand, event_timestamp::DATE AS event_day, count(*) AS event_count, count(DISTINCT customer_id) AS shoppers
FROM ({ENRICHED_EVENTS})
WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL AND brand IS NOT NULL
GROUP BY brand, ROLLUP (event_day)
"""

EXACT_VALUE_COUNTS = """
SELECT field, value, count(*) AS true_rows, sum(count(*)) OVER (PARTITION BY field)::BIGINT AS total_rows
FROM (UNPIVOT clickstream_events ON customer_id, session_id, product_id INTO NAME field VALUE value)
GROUP BY field, value
"""
