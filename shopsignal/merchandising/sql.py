"""Brute-force DuckDB reference queries over the archive. Tests compare the merchandising jobs against them."""

from shopsignal.browsing.sql import RECENT_ACTIVITY
from shopsignal.catalog.sql import VERSION_TIMES, VERSIONED_PRODUCTS
from shopsignal.interest.sql import TOP_CATEGORIES
from shopsignal.search.sql import COSINE, VALID_PRODUCT_VECTORS
from shopsignal.sources.sql import TIMED_EVENTS

UNCARTED_CATEGORY_PICKS = f"""
WITH carted AS (
  SELECT DISTINCT customer_id, product_id FROM clickstream_events
  WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL),
demand AS (
  SELECT product_id, category, count(*) AS shoppers FROM carted JOIN products_catalog USING (product_id) GROUP BY ALL),
wanted AS (SELECT customer_id, position AS category_position, category FROM ({TOP_CATEGORIES}) WHERE position <= 3)
SELECT customer_id, category_position, category,
       row_number() OVER (PARTITION BY customer_id, category ORDER BY shoppers DESC, product_id)::INT AS position,
       product_id, shoppers
FROM wanted JOIN demand USING (category) ANTI JOIN carted USING (customer_id, product_id) QUALIFY position <= 3
"""

TASTE_RECOMMENDATIONS = f"""
WITH activity AS ({RECENT_ACTIVITY}), items AS ({VALID_PRODUCT_VECTORS}),
means AS (
  SELECT customer_id, i, avg(x) AS x
  FROM (SELECT customer_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS i
        FROM activity JOIN items USING (product_id))
  GROUP BY ALL),
scored AS (
  SELECT customer_id, product_id, {COSINE} AS score
  FROM (SELECT customer_id, list(x ORDER BY i) AS vector FROM means GROUP BY customer_id) a,
       (FROM items SEMI JOIN products_catalog USING (product_id)) b)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS position,
       product_id, score
FROM scored ANTI JOIN activity USING (customer_id, product_id) QUALIFY position <= 10
"""

COBROWSED_PRODUCTS = """
WITH members AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS reach
  FROM (SELECT DISTINCT session_id, product_id FROM clickstream_events)
  WHERE session_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS position,
       b.product_id AS other_id, count(*) AS shared_sessions, count(*) / a.reach AS confidence,
       confidence * (SELECT count(DISTINCT session_id) FROM members) / b.reach AS lift
FROM members a JOIN members b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach HAVING count(*) >= 2 QUALIFY position <= 10
"""

SHOPPER_GAINS = f"""
WITH gains AS (
  SELECT p.category, product_id,
         count(DISTINCT customer_id) FILTER (event_timestamp::DATE IN ('2024-01-29', '2024-01-30')) AS recent_shoppers,
         count(DISTINCT customer_id) FILTER (event_timestamp::DATE IN ('2024-01-27', '2024-01-28')) AS earlier_shoppers,
         recent_shoppers - earlier_shoppers AS gain
  FROM ({TIMED_EVENTS}) JOIN products_catalog p USING (product_id) GROUP BY p.category, product_id)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY gain DESC, product_id)::INT AS position,
       * EXCLUDE (category)
FROM gains WHERE gain > 0 QUALIFY position <= 10
"""

PRICE_DROPS = f"""
WITH times AS ({VERSION_TIMES}), prices AS ({VERSIONED_PRODUCTS}),
saved AS (
  SELECT customer_id, product_id, max(event_timestamp) AS saved_at FROM ({TIMED_EVENTS})
  WHERE event_type IN ('wishlist', 'add_to_cart') AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY ALL)
SELECT customer_id, product_id, saved_at, earlier.price AS price_then, latest.price AS price_now,
       earlier.price - latest.price AS saving
FROM saved JOIN prices earlier USING (product_id) JOIN prices latest USING (product_id)
WHERE earlier.v = (SELECT count(*) FROM times WHERE times.uploaded_at <= saved_at)
  AND latest.v = (SELECT max(v) FROM times) AND latest.price < earlier.price
"""

FREQUENT_STYLE_SETS = """
WITH RECURSIVE items AS (
  SELECT DISTINCT session_id, subcategory FROM clickstream_events JOIN products_catalog USING (product_id)
  WHERE event_type IN ('add_to_cart', 'wishlist') AND session_id IS NOT NULL AND subcategory <> ''),
total AS (SELECT count(DISTINCT session_id) AS n FROM items),
contained AS (
  SELECT session_id, [subcategory] AS styles FROM items
  UNION ALL
  SELECT session_id, list_append(styles, subcategory) FROM contained JOIN items USING (session_id)
  WHERE subcategory > styles[-1]
  QUALIFY count(*) OVER (PARTITION BY styles, subcategory) >= greatest(5, (SELECT n FROM total) / 5000))
SELECT styles, len(styles)::INT AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM contained WHERE len(styles) > 1 GROUP BY styles
"""

# PageRank input, one row per session event. ``target`` is null if the session ends or stays on the same product.
BROWSING_TRANSITIONS = f"""
SELECT product_id AS source,
       nullif(lead(product_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id, product_id),
              product_id) AS target
FROM ({TIMED_EVENTS}) WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
"""
