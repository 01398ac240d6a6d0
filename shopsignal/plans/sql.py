"""DuckDB reference queries over the archived tables. Tests compare their results with the scheduled jobs' output."""

from shopsignal.assistant.sql import CONTEXT_RECORDS
from shopsignal.browsing.sql import ENRICHED_COLUMNS
from shopsignal.interest.sql import RANKED_INTEREST_TEMPLATE
from shopsignal.search.sql import TEXT_HITS_TEMPLATE, TOKEN_INDEX
from shopsignal.sources.sql import TIMED_EVENTS

# Empty strings and nulls are indistinguishable in CSV files.
_DELIVERED_EVENTS = f"""
SELECT nullif(COLUMNS('^(.*_id|event_type|category)$'), '') AS '\\1', event_timestamp, duration_seconds, points
FROM ({TIMED_EVENTS})
"""

INTEREST_FROM_FILES = RANKED_INTEREST_TEMPLATE.format(events=_DELIVERED_EVENTS)

EVENTS_WITH_LATEST_UPLOAD = f"""
SELECT {ENRICHED_COLUMNS}
FROM ({_DELIVERED_EVENTS}) e LEFT JOIN (
  SELECT nullif(COLUMNS('^(product_.*|subcategory|brand)$'), '') AS '\\1', price
  FROM catalog_uploads WHERE uploaded_at = (SELECT max(uploaded_at) FROM catalog_uploads)) p USING (product_id)
"""

_RAW_TEST_SEARCH_HITS = TEXT_HITS_TEMPLATE.format(
    searches="SELECT 0 AS query_id, 'casual denim jeans' AS text",
    key="query_id",
    index=TOKEN_INDEX,
    k=5,
)

TEST_SEARCH_HITS = f"SELECT * EXCLUDE (query_id) FROM ({_RAW_TEST_SEARCH_HITS})"

TABLE_SIZES = f"""
SELECT unnest(['bronze_clickstream', 'silver_clickstream_enriched']) AS table_name, 1 AS task, count(*) AS row_count,
       count(DISTINCT event_id) AS distinct_ids
FROM ({_DELIVERED_EVENTS})
UNION ALL SELECT 'gold_category_interest', 1, count(*), count(DISTINCT customer_id) FROM ({INTEREST_FROM_FILES})
UNION ALL SELECT 'bronze_products', 1, count(*), count(*) FROM products_catalog
UNION ALL SELECT unnest(['gold_product_catalog', 'product_index']), 2, count(*), count(*) FROM products_catalog
UNION ALL SELECT 'bronze_customer_profiles', 2, count(*), count(DISTINCT nullif(customer_id, '')) FROM customer_profiles
"""

ERASURE_ROW_COUNTS = """
WITH events AS (
  SELECT nullif(customer_id, '') AS customer_id, nullif(category, '') AS category,
         landed_at < TIMESTAMP '2024-01-30' AS was_stored
  FROM clickstream_events),
names AS (
  SELECT unnest(['bronze_clickstream', 'silver_clickstream_enriched', 'gold_category_interest',
                 'bronze_customer_profiles', 'reply_log']) AS table_name),
delivered AS (
  SELECT unnest(['bronze_clickstream', 'silver_clickstream_enriched']) AS table_name, customer_id, was_stored
  FROM events
  UNION ALL SELECT 'gold_category_interest', customer_id, bool_or(was_stored) FROM events GROUP BY customer_id, category
  UNION ALL SELECT 'bronze_customer_profiles', nullif(customer_id, ''), true FROM customer_profiles
  UNION ALL SELECT 'reply_log', nullif(customer_id, ''), true FROM served_replies),
lapsed AS (
  SELECT customer_id, true AS is_erased FROM customer_profiles
  GROUP BY customer_id HAVING max(last_purchase_date) < DATE '2023-01-31')
SELECT table_name, count(*) FILTER (was_stored) AS rows_before,
       count(is_erased) FILTER (was_stored) AS rows_erased,
       count(was_stored) FILTER (is_erased IS NULL) AS rows_final,
       count(DISTINCT customer_id) FILTER (is_erased IS NULL) AS customers_final
FROM names LEFT JOIN delivered USING (table_name) LEFT JOIN lapsed USING (customer_id)
GROUP BY table_name
"""

SAMPLE_CUSTOMER_CONTEXT = f"""
SELECT customer_id, coalesce(categories, []) AS categories, coalesce(activity, []) AS activity,
       (SELECT count(*) FROM clickstream_events) AS silver_rows,
       (SELECT count(DISTINCT (customer_id, category)) FROM clickstream_events) AS gold_rows
FROM (SELECT printf('c_%05d', unnest(range(1, 11) || [42, 99999])) AS customer_id)
LEFT JOIN ({CONTEXT_RECORDS}) USING (customer_id)
"""
