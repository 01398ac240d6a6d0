"""What the loads and exports return, in DuckDB SQL over the archive's tables. Tests compare the two."""

TIMED_EVENTS = r"""
SELECT *,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND event_time >= '0001'
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_timestamp,
       CASE event_type WHEN 'view' THEN 60 + duration_seconds::BIGINT WHEN 'click' THEN 120
            WHEN 'search' THEN 180 WHEN 'wishlist' THEN 240 WHEN 'add_to_cart' THEN 300 ELSE 60 END AS points
FROM clickstream_events
"""

# Every line after a file's header, with the list ``f`` of its unquoted fields.
CSV_RECORDS = """
SELECT file_name,
       [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM landing_lines
WHERE trim(line_text, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
"""

LANDED_PRODUCTS = f"""
SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, f[4] AS subcategory, f[5] AS brand,
       try_cast(f[6] AS DOUBLE) AS price
FROM ({CSV_RECORDS}) WHERE file_name GLOB 'products_catalog*.csv'
"""

LANDED_PROFILES = f"""
SELECT f[1] AS customer_id, f[2] AS email, f[3] AS first_name, f[4] AS last_name,
       try_strptime(f[5], '%Y-%m-%d')::DATE AS signup_date, f[6] AS loyalty_tier,
       CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN try_cast(f[7] AS INT) END AS total_purchases,
       try_cast(f[8] AS DOUBLE) AS ltv, try_strptime(f[9], '%Y-%m-%d')::DATE AS last_purchase_date
FROM ({CSV_RECORDS}) WHERE file_name GLOB 'customer_profiles*.csv'
"""

EXPORTED_PROFILES = """
SELECT nullif(customer_id, '') AS customer_id, nullif(last_name, '') AS last_name,
       nullif(first_name, '') AS first_name, nullif(loyalty_tier, '') AS loyalty_tier,
       ltv, total_purchases, signup_date, last_purchase_date
FROM customer_profiles
"""

EXPORTED_EVENTS = "SELECT * EXCLUDE (landed_at), 8 AS key_count FROM clickstream_events"
