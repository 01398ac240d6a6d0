"""DuckDB reference queries over the archive tables. Tests compare the catalog jobs' output against them."""

DESCRIPTION = """
concat_ws(' ', brand, subcategory, category) || concat_ws(' ', '. Category:', category)
  || concat_ws(' ', '. Subcategory:', subcategory) || concat_ws(' ', '. Brand:', brand)
  || concat('. Price: $', format('{:,.2f}', price))
"""

DESCRIBED_PRODUCTS = f"SELECT *, {DESCRIPTION} AS description FROM products_catalog"

DISPLAY_NAMES = """
SELECT product_id, concat_ws(' ', brand, subcategory) AS base_name,
       (row_number() OVER (PARTITION BY base_name ORDER BY product_id) - 1)::INT AS repeat_no,
       concat_ws(' #', base_name, nullif(repeat_no, 0)) AS display_name
FROM products_catalog
"""

_ATTRIBUTES = "product_name, category, subcategory, brand, price"

UPLOAD_VIOLATIONS = f"""
WITH ids AS (
  SELECT uploaded_at, count(*) AS n, count(DISTINCT struct_pack({_ATTRIBUTES})) AS variants,
         count(*) - count(price) FILTER (category <> '' AND subcategory <> '' AND brand <> '') AS incomplete
  FROM catalog_uploads GROUP BY uploaded_at, product_id)
SELECT uploaded_at, sum(n)::BIGINT AS row_count, count(*) AS product_count, count(*) FILTER (n > 1) AS repeated_ids,
       count(*) FILTER (variants > 1) AS conflicting_ids, sum(incomplete)::BIGINT AS incomplete_rows,
       max(n) = 1 AS key_ok
FROM ids GROUP BY uploaded_at
"""

# Version 0 is the base catalog, before any upload.
VERSION_TIMES = """
SELECT 0 AS v, NULL::TIMESTAMP AS uploaded_at
UNION ALL SELECT row_number() OVER (ORDER BY uploaded_at), uploaded_at FROM catalog_uploads GROUP BY uploaded_at
"""

VERSIONED_PRODUCTS = f"""
SELECT *, NULL::TIMESTAMP AS uploaded_at, 0 AS v FROM products_catalog
UNION ALL BY NAME
FROM catalog_uploads JOIN ({VERSION_TIMES}) USING (uploaded_at)
QUALIFY row_number() OVER (PARTITION BY v, product_id ORDER BY {_ATTRIBUTES}) = 1
"""

_PRODUCT_STRUCTS = f"SELECT product_id, v, struct_pack({_ATTRIBUTES}) AS details FROM ({VERSIONED_PRODUCTS})"

CHANGE_FEED = f"""
WITH changes AS (
  SELECT coalesce(now.v, earlier.v + 1) AS v, coalesce(now.product_id, earlier.product_id) AS product_id,
         CASE WHEN earlier.v IS NULL THEN 'insert' WHEN now.v IS NULL THEN 'delete' ELSE 'update' END AS change_type,
         coalesce(now.details, earlier.details) AS shown, earlier.details.price AS old_price
  FROM ({_PRODUCT_STRUCTS}) now FULL JOIN ({_PRODUCT_STRUCTS}) earlier ON now.product_id = earlier.product_id AND now.v = earlier.v + 1
  WHERE now.details IS DISTINCT FROM earlier.details)
SELECT uploaded_at, change_type, product_id, shown.*, old_price
FROM changes JOIN ({VERSION_TIMES}) USING (v) WHERE v > 0
"""

VALIDITY_PERIODS = f"""
WITH islands AS (SELECT *, v - row_number() OVER (PARTITION BY product_id, details ORDER BY v) AS run FROM ({_PRODUCT_STRUCTS})),
runs AS (SELECT product_id, details, min(v) AS opens, max(v) + 1 AS closes FROM islands GROUP BY 1, 2, run)
SELECT product_id, details.*, row_number() OVER (PARTITION BY product_id ORDER BY opens)::INT AS version,
       a.uploaded_at AS valid_from, b.uploaded_at AS valid_to
FROM runs JOIN ({VERSION_TIMES}) a ON a.v = opens LEFT JOIN ({VERSION_TIMES}) b ON b.v = closes
"""
