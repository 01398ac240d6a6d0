"""DuckDB reference queries over the archive tables. Tests compare the customer jobs' output against them."""

from shopsignal.sources.sql import TIMED_EVENTS

CURRENT_PROFILES = """
SELECT * FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, email, first_name,
                           last_name, loyalty_tier, total_purchases, ltv, last_purchase_date) = 1
"""

KNOWN_CUSTOMERS = """
SELECT customer_id FROM customer_profiles UNION SELECT customer_id FROM clickstream_events WHERE customer_id IS NOT NULL
"""

_ADDRESS = "nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"

CLEANED_ADDRESSES = f"SELECT *, {_ADDRESS} AS address FROM ({CURRENT_PROFILES})"

MASKED_PROFILES_WITHOUT_TOKENS = f"""
SELECT customer_id, CASE WHEN contains(address, '@') THEN string_split(address, '@')[-1] END AS email_domain,
       date_trunc('month', signup_date)::DATE AS signup_month, loyalty_tier, total_purchases, ltv, last_purchase_date
FROM ({CLEANED_ADDRESSES})
"""

HOUSEHOLDS = f"""
WITH RECURSIVE clues AS (
  SELECT customer_id, 'email' AS kind, {_ADDRESS} AS clue FROM customer_profiles
  UNION SELECT customer_id, 'session', session_id FROM clickstream_events WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM clues a JOIN clues b USING (kind, clue)),
reached AS (
  SELECT customer_id, customer_id AS origin FROM ({KNOWN_CUSTOMERS})
  UNION SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY customer_id
"""

CATEGORY_AUDIENCES = f"""
SELECT category, customer_id, sum(points) / 60 AS interest_score,
       rank() OVER (PARTITION BY category ORDER BY sum(points) DESC) AS audience_rank,
       count(*) OVER (PARTITION BY category) AS category_size
FROM ({TIMED_EVENTS}) WHERE customer_id IS NOT NULL AND category IS NOT NULL AND points IS NOT NULL
GROUP BY category, customer_id
QUALIFY audience_rank <= ceil(category_size / 10)
"""

LAPSED_MEMBERS_BROWSING = f"""
WITH counts AS (
  SELECT customer_id, category, count(*) AS n FROM ({TIMED_EVENTS})
  WHERE event_timestamp >= TIMESTAMP '2024-01-29' GROUP BY ALL)
SELECT customer_id, loyalty_tier, ltv, (DATE '2024-01-31' - last_purchase_date)::INT AS days_since_purchase,
       sum(n)::BIGINT AS recent_events,
       first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM ({CURRENT_PROFILES}) JOIN counts USING (customer_id)
WHERE days_since_purchase >= 180 GROUP BY ALL
"""

# Exact all-pairs customer overlaps; the approximate lookalikes are a subset of these pairs.
ALL_CUSTOMER_OVERLAPS = """
WITH sets AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
  FROM (SELECT DISTINCT customer_id, product_id FROM clickstream_events)
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL QUALIFY size >= 5)
SELECT a.customer_id, b.customer_id AS lookalike_id, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.product_id = b.product_id AND a.customer_id <> b.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
"""

_QUINTILE_TEMPLATE = "CASE WHEN {0} IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY {0}) - 1) // count({0}) OVER () END::INT"

PURCHASE_QUINTILES = f"""
SELECT *, count(*) OVER (PARTITION BY recency_score, frequency_score, value_score) AS cell_size
FROM (SELECT customer_id, loyalty_tier, {_QUINTILE_TEMPLATE.format("last_purchase_date")} AS recency_score,
             {_QUINTILE_TEMPLATE.format("total_purchases")} AS frequency_score,
             {_QUINTILE_TEMPLATE.format("if(isfinite(ltv), ltv, NULL)")} AS value_score
      FROM ({CURRENT_PROFILES}))
"""
