"""What the interest queries return, in DuckDB SQL over the archive's tables. Tests compare the two."""

from shopsignal.customers.sql import CURRENT_PROFILES
from shopsignal.sources.sql import TIMED_EVENTS

# Ranks whichever events are put in place of {events}.
RANKED_INTEREST_TEMPLATE = """
SELECT customer_id, category, sum(points) / 60 AS interest_score, count(*) AS event_count,
       max(event_timestamp) AS last_interaction,
       rank() OVER (PARTITION BY customer_id ORDER BY sum(points) DESC NULLS LAST)::INT AS rank
FROM ({events}) GROUP BY customer_id, category
"""

RANKED_INTEREST = RANKED_INTEREST_TEMPLATE.format(events=TIMED_EVENTS)

TOP_CATEGORIES = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY rank, category NULLS LAST)::INT AS position,
       category, interest_score, event_count, last_interaction
FROM ({RANKED_INTEREST}) WHERE customer_id IS NOT NULL QUALIFY position <= 5
"""

_PREVIOUS_INTEREST = RANKED_INTEREST_TEMPLATE.format(
    events=f"{TIMED_EVENTS} WHERE landed_at < TIMESTAMP '2024-01-30'"
)

MERGED_INTEREST = f"""
SELECT now.*,
       CASE WHEN earlier.rank IS NULL THEN 'inserted' WHEN earlier.event_count = now.event_count THEN 'kept'
            ELSE 'updated' END AS change,
       earlier.rank AS previous_rank
FROM ({RANKED_INTEREST}) now LEFT JOIN ({_PREVIOUS_INTEREST}) earlier
  ON now.customer_id IS NOT DISTINCT FROM earlier.customer_id AND now.category IS NOT DISTINCT FROM earlier.category
"""

DECAYED_INTEREST = f"""
SELECT customer_id, category,
       sum(greatest(points, 60) / 60 * pow(0.5, greatest(epoch(TIMESTAMP '2024-01-31' - event_timestamp), 0) / 172800))
         AS decayed_score,
       count(*) AS event_count,
       rank() OVER (PARTITION BY customer_id ORDER BY round(decayed_score, 6) DESC)::INT AS rank
FROM ({TIMED_EVENTS})
WHERE customer_id IS NOT NULL AND category IS NOT NULL AND event_timestamp IS NOT NULL AND points IS NOT NULL
GROUP BY customer_id, category
"""

FAVOURITE_BRANDS = f"""
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY sum(points) DESC NULLS LAST, brand)::INT AS position,
       brand, sum(points) / 60 AS affinity, count(*) AS event_count, count(DISTINCT product_id) AS products,
       avg(price) AS mean_price
FROM ({TIMED_EVENTS}) JOIN products_catalog USING (product_id)
WHERE customer_id IS NOT NULL AND brand <> '' GROUP BY customer_id, brand QUALIFY position <= 5
"""

INTEREST_AT_SERVING = f"""
WITH known AS (
  SELECT reply_id, r.customer_id, category, count(event_id) AS n, sum(points) AS total
  FROM (SELECT DISTINCT reply_id, customer_id, served_at FROM served_replies) r
  LEFT JOIN ({TIMED_EVENTS}) e ON e.customer_id = r.customer_id AND landed_at <= served_at
  GROUP BY ALL)
SELECT reply_id, customer_id, sum(n)::BIGINT AS known_events,
       first(category ORDER BY total DESC, category) FILTER (category IS NOT NULL AND total IS NOT NULL)
         AS top_category,
       max(total) FILTER (category IS NOT NULL) / 60 AS interest_score
FROM known GROUP BY ALL
"""

BACKTEST_HITS = f"""
WITH usable AS (FROM ({TIMED_EVENTS}) WHERE customer_id IS NOT NULL AND category IS NOT NULL),
own AS (
  SELECT customer_id, category,
         row_number() OVER (PARTITION BY customer_id ORDER BY sum(points) DESC NULLS LAST, category) AS own_place
  FROM usable WHERE event_timestamp < TIMESTAMP '2024-01-29' GROUP BY customer_id, category),
shared AS (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) AS place FROM own GROUP BY category),
carted AS (
  SELECT DISTINCT customer_id, category, own_place, place
  FROM usable LEFT JOIN own USING (customer_id, category) LEFT JOIN shared USING (category)
  WHERE event_type = 'add_to_cart' AND event_timestamp::DATE IN (DATE '2024-01-29', DATE '2024-01-30')
    AND customer_id IN (SELECT customer_id FROM own))
SELECT k, count(customer_id) AS targets, count(*) FILTER (own_place <= k) AS personal_hits,
       count(*) FILTER (place <= k) AS common_hits,
       personal_hits / nullif(targets, 0) AS personal_rate, common_hits / nullif(targets, 0) AS common_rate
FROM (VALUES (1), (3), (5)) depths(k) LEFT JOIN carted ON true GROUP BY k
"""

TOP_CATEGORY_TRANSITIONS = f"""
WITH favourites AS (
  SELECT customer_id, category, event_timestamp >= TIMESTAMP '2024-01-24' AS is_second
  FROM ({TIMED_EVENTS})
  WHERE customer_id IS NOT NULL AND category IS NOT NULL AND points IS NOT NULL
    AND event_timestamp::DATE BETWEEN DATE '2024-01-17' AND DATE '2024-01-30'
  GROUP BY customer_id, category, is_second
  QUALIFY row_number() OVER (PARTITION BY customer_id, is_second ORDER BY sum(points) DESC, category) = 1),
moves AS (
  SELECT min(category) FILTER (NOT is_second) AS from_category, min(category) FILTER (is_second) AS to_category
  FROM favourites GROUP BY customer_id)
SELECT from_category, to_category, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM moves GROUP BY from_category, to_category
"""

INTEREST_BY_TIER_AND_CATEGORY = f"""
SELECT ['tier_category', 'tier', 'category', 'all'][grouping(loyalty_tier, category) + 1] AS level,
       loyalty_tier, category, count(*) AS event_count, count(DISTINCT customer_id) AS customers,
       sum(points) / 60 AS interest_score
FROM ({TIMED_EVENTS}) LEFT JOIN ({CURRENT_PROFILES}) USING (customer_id)
GROUP BY CUBE (loyalty_tier, category) HAVING count(*) > 0
"""
