"""DuckDB reference queries over the archive tables, used in tests to verify the output of each assistant stage."""

from shopsignal.browsing.sql import RECENT_ACTIVITY, RECENT_BRANDS_AND_STYLES
from shopsignal.catalog.sql import VERSION_TIMES, VERSIONED_PRODUCTS
from shopsignal.customers.sql import CURRENT_PROFILES, KNOWN_CUSTOMERS
from shopsignal.interest.sql import RANKED_INTEREST_TEMPLATE, TOP_CATEGORIES
from shopsignal.search.sql import TEXT_HITS, TEXT_HITS_TEMPLATE, TOKEN_INDEX
from shopsignal.sources.sql import TIMED_EVENTS

IDENTIFIED_REQUESTS = """
SELECT DISTINCT request_id, coalesce(messages[-1].content, '') AS message,
       nullif(regexp_extract(message, 'c_[0-9]{5,}'), '') AS customer_id, customer_id[:7] AS five_digit_id
FROM chat_requests
"""

REQUESTED_PROFILES = f"""
SELECT request_id, p.* FROM ({IDENTIFIED_REQUESTS}) r JOIN ({CURRENT_PROFILES}) p ON p.customer_id = r.customer_id
"""

CONTEXT_RECORDS = f"""
WITH interests AS (
  SELECT customer_id, list(struct_pack(category, interest_score, event_count, last_interaction) ORDER BY position) AS c
  FROM ({TOP_CATEGORIES}) GROUP BY customer_id),
browsing AS (
  SELECT customer_id,
         list(struct_pack(event_type, product_id, product_name, category, subcategory, brand, price, event_timestamp)
              ORDER BY position) AS a
  FROM ({RECENT_ACTIVITY}) GROUP BY customer_id)
SELECT customer_id, first_name, loyalty_tier, coalesce(c, []) AS categories, coalesce(a, []) AS activity
FROM ({KNOWN_CUSTOMERS}) LEFT JOIN ({CURRENT_PROFILES}) USING (customer_id)
LEFT JOIN interests USING (customer_id) LEFT JOIN browsing USING (customer_id)
"""

REQUESTS_WITH_CONTEXT = f"""
SELECT request_id, r.customer_id, p.customer_id IS NOT NULL AS has_profile, p.first_name, p.loyalty_tier, ltv,
       coalesce([x.category FOR x IN c.categories], []) AS categories,
       coalesce([x.product_id FOR x IN activity], []) AS recent_ids,
       coalesce([x.product_name FOR x IN activity], []) AS recent_names
FROM ({IDENTIFIED_REQUESTS}) r LEFT JOIN ({CURRENT_PROFILES}) p ON p.customer_id = r.customer_id
LEFT JOIN ({CONTEXT_RECORDS}) c ON c.customer_id = r.customer_id
"""

EXPANDED_QUERIES = f"""
WITH interests AS (
  SELECT customer_id, string_agg(category, ', ' ORDER BY position) AS names
  FROM ({TOP_CATEGORIES}) WHERE position <= 3 GROUP BY customer_id)
SELECT request_id, customer_id,
       concat(message, '. Interests: ' || names,
              CASE WHEN brands <> [] THEN '. Brands: ' || array_to_string(brands, ', ') END,
              CASE WHEN styles <> [] THEN '. Styles: ' || array_to_string(styles, ', ') END) AS search_text
FROM ({IDENTIFIED_REQUESTS}) LEFT JOIN interests USING (customer_id)
LEFT JOIN ({RECENT_BRANDS_AND_STYLES}) USING (customer_id)
"""

PERSONALIZED_HITS = TEXT_HITS_TEMPLATE.format(
    searches=f"SELECT request_id, search_text AS text FROM ({EXPANDED_QUERIES})",
    key="request_id",
    index=TOKEN_INDEX,
    k=10,
)

_PRICE = "coalesce(regexp_replace(printf('%.2f', price), '0$', ''), 'None')"

PROFILE_BLOCKS = f"""
SELECT k.customer_id,
       CASE WHEN p.customer_id IS NULL THEN 'No profile found.' ELSE concat_ws(chr(10),
         'Name: ' || coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None'),
         'Loyalty tier: ' || coalesce(loyalty_tier, 'None'),
         'Total purchases: ' || coalesce(total_purchases::TEXT, 'None'),
         'Lifetime value: $' || {_PRICE.replace("price", "ltv")},
         'Last purchase: ' || coalesce(last_purchase_date::TEXT, 'None')) END AS profile_text
FROM ({KNOWN_CUSTOMERS}) k LEFT JOIN ({CURRENT_PROFILES}) p ON p.customer_id = k.customer_id
"""

CATEGORY_BLOCKS = f"""
SELECT customer_id,
       coalesce(string_agg(printf('- %s: score %s (%d events)', coalesce(category, 'None'),
                                  coalesce(printf('%.1f', interest_score), 'None'), event_count),
                           chr(10) ORDER BY position), 'No category data.') AS categories_text
FROM ({KNOWN_CUSTOMERS}) LEFT JOIN ({TOP_CATEGORIES}) USING (customer_id) GROUP BY customer_id
"""

ACTIVITY_BLOCKS = f"""
SELECT customer_id,
       coalesce(string_agg(printf('- %s %s (%s, $%s)', coalesce(event_type, 'None'), coalesce(product_name, 'None'),
                                  coalesce(brand, 'None'), {_PRICE}),
                           chr(10) ORDER BY position) FILTER (position <= 10), 'No recent activity.') AS activity_text
FROM ({KNOWN_CUSTOMERS}) LEFT JOIN ({RECENT_ACTIVITY}) USING (customer_id) GROUP BY customer_id
"""

_HIT_LINES = f"""
coalesce(string_agg(printf('- %s by %s — $%s (%s/%s, match: %s)', coalesce(product_name, 'None'),
                           coalesce(brand, 'None'), {_PRICE}, coalesce(category, 'None'),
                           coalesce(subcategory, 'None'), regexp_replace(printf('%.6f', score), '0{{1,5}}$', '')),
                    chr(10) ORDER BY position), 'No matching products found.')
"""

HIT_BLOCKS = f"""
SELECT query_id, {_HIT_LINES} AS products_text
FROM search_queries LEFT JOIN ({TEXT_HITS}) USING (query_id) GROUP BY query_id
"""

PROMPT_PARTS = f"""
SELECT request_id, coalesce(p.profile_text, 'No profile found.') AS profile_text,
       coalesce(c.categories_text, 'No category data.') AS categories_text,
       coalesce(a.activity_text, 'No recent activity.') AS activity_text,
       {_HIT_LINES} AS products_text, message AS user_message
FROM ({IDENTIFIED_REQUESTS}) LEFT JOIN ({PROFILE_BLOCKS}) p USING (customer_id)
LEFT JOIN ({CATEGORY_BLOCKS}) c USING (customer_id) LEFT JOIN ({ACTIVITY_BLOCKS}) a USING (customer_id)
LEFT JOIN ({PERSONALIZED_HITS}) USING (request_id)
GROUP BY request_id, p.profile_text, c.categories_text, a.activity_text, message
"""

RETRIEVED_PRODUCTS = f"""
SELECT request_id, customer_id, search_text,
       coalesce(list(product_id ORDER BY position) FILTER (position IS NOT NULL), []) AS retrieved
FROM ({EXPANDED_QUERIES}) LEFT JOIN ({PERSONALIZED_HITS}) USING (request_id) GROUP BY ALL
"""

RESPONSES_WITHOUT_TEXT = f"""
SELECT request_id, customer_id, retrieved, coalesce(loyalty_tier IN ('gold', 'platinum'), false) AS perks,
       0 AS choice_index, 'assistant' AS role
FROM ({RETRIEVED_PRODUCTS}) LEFT JOIN ({CURRENT_PROFILES}) USING (customer_id)
"""

_CALLS = """
SELECT *, CASE WHEN json_type(document, '$.choices[0].message.content') = 'VARCHAR'
               THEN json_extract_string(document, '$.choices[0].message.content') END AS reply
FROM (SELECT DISTINCT *, CASE WHEN json_valid(response) THEN response END AS document FROM served_replies)
"""

EXTRACTED_REPLIES = f"""
SELECT reply_id,
       CASE WHEN response IS NULL THEN 'missing' WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN reply IS NULL THEN 'no_content' ELSE 'ok' END AS status,
       CASE WHEN reply IS NULL THEN [] ELSE [{{'index': 0, 'message': {{'role': 'assistant', 'content': reply}}}}] END
         AS choices
FROM ({_CALLS})
"""

RULE_CHECKS = f"""
WITH named AS (
  SELECT reply_id, count(DISTINCT product_name) AS n
  FROM (SELECT *, unnest(offered) AS product_id FROM ({_CALLS})) JOIN products_catalog USING (product_id)
  WHERE product_name <> '' AND contains(reply, product_name) GROUP BY reply_id)
SELECT reply_id, coalesce(n, 0)::INT AS named_products, named_products BETWEEN 3 AND 5 AS count_ok,
       contains(reply, nullif(trim(first_name, ' '), '')) AS greets_by_name,
       contains(reply, nullif(trim(loyalty_tier, ' '), '')) AS mentions_tier,
       contains(reply, nullif(trim(email, ' '), '')) AS exposes_email
FROM ({_CALLS}) LEFT JOIN named USING (reply_id) LEFT JOIN ({CURRENT_PROFILES}) USING (customer_id)
WHERE reply IS NOT NULL
"""

ALL_OFFERS = """
SELECT reply_id, served_at, customer_id, product_id, min(place)::INT AS position
FROM (SELECT *, unnest(offered) AS product_id, generate_subscripts(offered, 1) AS place FROM served_replies)
WHERE product_id IS NOT NULL GROUP BY ALL
"""

SIGNED_IN_OFFERS = f"FROM ({ALL_OFFERS}) WHERE customer_id IS NOT NULL"

CART_ADDITIONS = f"""
SELECT DISTINCT event_id, customer_id, product_id, event_timestamp AS carted_at
FROM ({TIMED_EVENTS}) WHERE event_type = 'add_to_cart'
"""

CONVERSION_BY_DAY_AND_POSITION = f"""
WITH shown AS ({SIGNED_IN_OFFERS}),
credits AS (
  SELECT reply_id, product_id, event_id FROM ({CART_ADDITIONS}) JOIN shown USING (customer_id, product_id)
  WHERE carted_at BETWEEN served_at AND served_at + INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY event_id, customer_id, product_id, carted_at
                             ORDER BY served_at DESC, reply_id DESC) = 1)
SELECT served_at::DATE AS served_day, position, count(DISTINCT reply_id) AS offers,
       count(DISTINCT reply_id) FILTER (event_id IS NOT NULL) AS converted_offers, count(event_id) AS carts,
       converted_offers / offers AS conversion_rate
FROM shown LEFT JOIN credits USING (reply_id, product_id) GROUP BY served_day, position
"""

STALE_OFFERS_BY_DAY = f"""
SELECT served_at::DATE AS served_day, count(*) AS offers, count(*) - count(p.v) AS stale_offers,
       stale_offers / offers AS stale_share
FROM (SELECT *, (SELECT count(*) FROM ({VERSION_TIMES}) WHERE uploaded_at <= served_at) AS v FROM ({ALL_OFFERS})) o
LEFT JOIN ({VERSIONED_PRODUCTS}) p ON p.product_id = o.product_id AND p.v = o.v GROUP BY served_day
"""

_AMOUNT_PATTERN = r"\$([0-9]+(?:,[0-9][0-9][0-9])*(?:\.[0-9]+)?)"

QUOTED_PRICE_CHECKS = f"""
WITH quotes AS (
  SELECT reply_id, offered, (SELECT count(*) FROM ({VERSION_TIMES}) WHERE uploaded_at <= served_at) AS v, quote_no,
         replace(amounts[quote_no], ',', '')::DOUBLE AS quoted_price,
         string_split(string_split_regex(reply, '{_AMOUNT_PATTERN}')[quote_no], chr(10))[-1] AS lead
  FROM (SELECT *, generate_subscripts(amounts, 1)::INT AS quote_no
        FROM (SELECT *, regexp_extract_all(reply, '{_AMOUNT_PATTERN}', 1) AS amounts FROM ({_CALLS})))),
names AS (
  SELECT product_id, product_name AS name, 0 AS since FROM products_catalog
  UNION SELECT product_id, product_name, v FROM catalog_uploads JOIN ({VERSION_TIMES}) USING (uploaded_at)),
meant AS (
  SELECT reply_id, quote_no, q.product_id, price, p.v IS NOT NULL AS listed,
         coalesce(abs(price - quoted_price) < 0.005, false) AS agrees
  FROM (SELECT *, unnest(offered) AS product_id FROM quotes) q JOIN names USING (product_id)
  LEFT JOIN ({VERSIONED_PRODUCTS}) p ON p.product_id = q.product_id AND p.v = q.v
  WHERE since <= q.v AND name <> '' AND contains(lead, name)
  QUALIFY row_number() OVER (PARTITION BY reply_id, quote_no
                             ORDER BY length(name) DESC, agrees DESC, list_position(offered, q.product_id)) = 1)
SELECT reply_id, quote_no, product_id, quoted_price, price AS catalog_price,
       CASE WHEN product_id IS NULL THEN 'unidentified' WHEN NOT listed THEN 'unlisted'
            WHEN price IS NULL THEN 'unpriced' WHEN agrees THEN 'correct' ELSE 'wrong' END AS status
FROM quotes LEFT JOIN meant USING (reply_id, quote_no)
"""

_HISTORY = f"FROM ({TIMED_EVENTS}) WHERE event_timestamp < TIMESTAMP '2024-01-29'"
_REPLAYED_HITS = TEXT_HITS_TEMPLATE.format(
    searches="SELECT DISTINCT text AS wording, text FROM requests",
    key="wording",
    index=TOKEN_INDEX,
    k=20,
)

RECALL_BY_DEPTH = f"""
WITH carted AS MATERIALIZED (
  SELECT DISTINCT customer_id, product_id, 1 AS hit FROM ({CART_ADDITIONS}) SEMI JOIN products_catalog USING (product_id)
  WHERE customer_id IS NOT NULL AND carted_at >= TIMESTAMP '2024-01-29' AND carted_at < TIMESTAMP '2024-01-31'),
grid AS (FROM (VALUES (1), (5)) a(top_n), (VALUES (48), (168)) b(hours), (VALUES (5), (10), (20)) c(num_results)),
interests AS (
  SELECT customer_id, list(category ORDER BY rank, category) AS categories
  FROM ({RANKED_INTEREST_TEMPLATE.format(events=_HISTORY)}) GROUP BY customer_id),
browsing AS (
  SELECT customer_id, hours,
         list((brand, subcategory) ORDER BY event_timestamp DESC, event_id DESC, event_type, product_id)[:10] AS seen
  FROM ({_HISTORY}) LEFT JOIN products_catalog USING (product_id), (SELECT DISTINCT hours FROM grid)
  WHERE event_timestamp >= TIMESTAMP '2024-01-29' - to_hours(hours) GROUP BY customer_id, hours),
requests AS MATERIALIZED (
  SELECT *, concat(customer_id, '. Interests: ' || list_aggr(categories[:least(top_n, 3)], 'string_agg', ', '),
    '. Brands: ' || list_aggr(list_filter(b, lambda x, i: x <> '' AND list_position(b, x) = i)[:5], 'string_agg', ', '),
    '. Styles: ' || list_aggr(list_filter(s, lambda x, i: x <> '' AND list_position(s, x) = i)[:5], 'string_agg', ', ')
  ) AS text
  FROM (SELECT *, [x[1] FOR x IN seen] AS b, [x[2] FOR x IN seen] AS s
        FROM (SELECT DISTINCT customer_id FROM carted) CROSS JOIN grid
        LEFT JOIN interests USING (customer_id) LEFT JOIN browsing USING (customer_id, hours))),
retrieved AS (
  FROM requests JOIN ({_REPLAYED_HITS}) ON wording = text AND position <= num_results
  LEFT JOIN carted USING (customer_id, product_id))
SELECT top_n, hours, num_results, (SELECT count(DISTINCT customer_id) FROM carted) AS requests,
       (SELECT count(*) FROM carted) AS targets, count(hit) AS hits, count(DISTINCT product_id) AS products,
       count(hit) / (SELECT nullif(count(*), 0) FROM carted) AS recall
FROM grid LEFT JOIN retrieved USING (top_n, hours, num_results) GROUP BY top_n, hours, num_results
"""
