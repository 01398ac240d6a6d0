"""Brute-force DuckDB reference queries over the archive tables, used by tests to verify the search jobs."""

from shopsignal.catalog.sql import (
    DESCRIBED_PRODUCTS,
    DESCRIPTION,
    VERSION_TIMES,
    VERSIONED_PRODUCTS,
)

_TOKENIZE_TEMPLATE = (
    "[lower(word) FOR word IN regexp_extract_all(coalesce({text}, ''), '[A-Za-z0-9]+')]"
)

# Adds ``tokens`` and ``counts`` computed from the ``description`` column of {products}.
_TOKEN_INDEX_TEMPLATE = f"""
SELECT * EXCLUDE (words), list_sort(list_distinct(words)) AS tokens,
       [len([word FOR word IN words IF word = token])::INT FOR token IN list_sort(list_distinct(words))] AS counts
FROM (SELECT *, {_TOKENIZE_TEMPLATE.format(text="description")} AS words FROM ({{products}}))
"""

TOKEN_INDEX = _TOKEN_INDEX_TEMPLATE.format(products=DESCRIBED_PRODUCTS)

_DESCRIBED_VERSIONS = (
    f"SELECT *, {DESCRIPTION} AS description FROM ({VERSIONED_PRODUCTS})"
)
_LATEST_INDEX = _TOKEN_INDEX_TEMPLATE.format(products=f"""
SELECT * EXCLUDE (uploaded_at, v) FROM ({_DESCRIBED_VERSIONS})
WHERE v = (SELECT max(v) FROM ({VERSION_TIMES}))
""")

INDEX_AFTER_LATEST_UPLOAD = f"""
SELECT latest.*, latest.description IS DISTINCT FROM base.description AS embedded_now
FROM ({_LATEST_INDEX}) latest LEFT JOIN ({DESCRIBED_PRODUCTS}) base USING (product_id)
"""

INDEX_AFTER_EVERY_UPLOAD = f"""
WITH versions AS ({_DESCRIBED_VERSIONS}),
embedded AS (
  SELECT now.product_id, max(now.uploaded_at) AS embedded_at
  FROM versions now ANTI JOIN versions earlier
    ON earlier.product_id = now.product_id AND earlier.v = now.v - 1 AND earlier.description = now.description
  GROUP BY ALL)
FROM ({_LATEST_INDEX}) JOIN embedded USING (product_id)
"""

# Top {k} products for each row of {searches}, which must have the columns {key} and ``text``.
TEXT_HITS_TEMPLATE = f"""
WITH searches AS ({{searches}}),
asked AS (
  SELECT {{key}}, token, count(*) AS n, sqrt(sum(n * n) OVER (PARTITION BY {{key}})) AS norm
  FROM (SELECT {{key}}, unnest({_TOKENIZE_TEMPLATE.format(text="text")}) AS token FROM searches) GROUP BY {{key}}, token),
listed AS (
  SELECT *, sqrt(sum(n * n) OVER (PARTITION BY product_id)) AS norm
  FROM (SELECT product_id, unnest(tokens) AS token, unnest(counts) AS n FROM ({{index}}))),
cosines AS (
  SELECT {{key}}, product_id, sum(a.n * l.n) / (a.norm * l.norm) AS cosine
  FROM asked a JOIN listed l USING (token) GROUP BY {{key}}, product_id, a.norm, l.norm),
scored AS (
  SELECT s.{{key}}, p.*, round(coalesce(cosine, 0), 6) AS score
  FROM searches s JOIN products_catalog p ON true LEFT JOIN cosines USING ({{key}}, product_id))
SELECT {{key}}, row_number() OVER (PARTITION BY {{key}} ORDER BY score DESC, product_id)::INT AS position,
       * EXCLUDE ({{key}})
FROM scored QUALIFY position <= {{k}}
"""

TEXT_HITS = TEXT_HITS_TEMPLATE.format(
    searches="SELECT query_id, query_text AS text FROM search_queries",
    key="query_id",
    index=TOKEN_INDEX,
    k=10,
)

_VALID_EMBEDDING_PREDICATE = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)
VALID_PRODUCT_VECTORS = f"SELECT product_id, embedding::DOUBLE[] AS vector FROM product_vectors WHERE {_VALID_EMBEDDING_PREDICATE}"
VALID_QUERY_VECTORS = f"SELECT query_id, embedding::DOUBLE[] AS vector FROM search_queries WHERE {_VALID_EMBEDDING_PREDICATE}"

# Rounded cosine similarity between ``a.vector`` and ``b.vector``.
COSINE = """
round(coalesce(list_dot_product(a.vector, b.vector)
               / nullif(sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)), 0), 0), 6)
"""

VECTOR_HITS = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, product_id)::INT AS position,
       product_id, score
FROM (SELECT query_id, product_id, {COSINE} AS score FROM ({VALID_QUERY_VECTORS}) a, ({VALID_PRODUCT_VECTORS}) b)
QUALIFY position <= 10
"""

NEIGHBOURS_IN_CATEGORY = f"""
WITH items AS (FROM ({VALID_PRODUCT_VECTORS}) JOIN products_catalog USING (product_id))
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, similar_id)::INT AS position,
       similar_id, category, score
FROM (SELECT a.product_id, b.product_id AS similar_id, category, {COSINE} AS score
      FROM items a JOIN items b USING (category) WHERE a.product_id <> b.product_id)
QUALIFY position <= 10
"""

PRODUCT_PAIR_SCORES = f"""
SELECT a.product_id, b.product_id AS other, {COSINE} AS score
FROM ({VALID_PRODUCT_VECTORS}) a JOIN ({VALID_PRODUCT_VECTORS}) b ON a.product_id <> b.product_id
"""

LISTING_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({PRODUCT_PAIR_SCORES}) WHERE score >= 0.98),
reached AS (
  SELECT product_id, product_id AS origin FROM product_vectors
  UNION SELECT other, origin FROM reached JOIN links USING (product_id) WHERE origin < other)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY product_id
"""

NEAREST_DISTINCT_PRODUCTS = f"""
WITH grouped AS (FROM ({VALID_PRODUCT_VECTORS}) JOIN ({LISTING_GROUPS}) USING (product_id))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, group_id)::INT AS position,
       group_id AS product_id, score, group_size AS listings
FROM (SELECT query_id, group_id, group_size, max({COSINE}) AS score
      FROM ({VALID_QUERY_VECTORS}) a, grouped b GROUP BY ALL)
QUALIFY position <= 10
"""

# Trigram counts hashed into 256 buckets for each row of {texts}, whose columns are read as ``id`` and ``text``.
_TRIGRAM_VECTORS = f"""
SELECT id, [len([slot FOR slot IN slots IF slot = wanted])::DOUBLE FOR wanted IN range(256)] AS vector
FROM (SELECT id, flatten([[(961 * ord(t[i]) + 31 * ord(t[i + 1]) + ord(t[i + 2])) % 256 FOR i IN range(1, len(t) - 1)]
                          FOR t IN [' ' || token || ' ' FOR token IN {_TOKENIZE_TEMPLATE.format(text="text")}]]) AS slots
      FROM ({{texts}}) AS texts(id, text))
"""

MODEL_SWITCH_COMPARISON = f"""
WITH earlier AS (SELECT query_id, list(product_id ORDER BY position) AS ids FROM ({TEXT_HITS}) GROUP BY query_id),
scores AS (
  SELECT a.id AS query_id, b.id, {COSINE} AS score
  FROM ({_TRIGRAM_VECTORS.format(texts="SELECT query_id, query_text FROM search_queries")}) a,
       ({_TRIGRAM_VECTORS.format(texts=f"SELECT product_id, description FROM ({DESCRIBED_PRODUCTS})")}) b),
later AS (
  SELECT query_id, arg_min(id, (-score, id), 10) AS ids, arg_min(score, (-score, id), 10) AS best
  FROM scores GROUP BY query_id)
SELECT query_id, coalesce(earlier.ids, []) AS old_ids, coalesce(later.ids, []) AS new_ids,
       coalesce(best, []) AS new_scores, len(list_intersect(old_ids, new_ids))::INT AS shared
FROM search_queries LEFT JOIN earlier USING (query_id) LEFT JOIN later USING (query_id)
"""

VOCABULARY_GAPS = f"""
SELECT token, count(DISTINCT query_id) AS searches, count(DISTINCT product_id) AS named_products
FROM (SELECT query_id, unnest({_TOKENIZE_TEMPLATE.format(text="query_text")}) AS token FROM search_queries)
LEFT JOIN (SELECT product_id, unnest({_TOKENIZE_TEMPLATE.format(text="product_name")}) AS token FROM products_catalog)
  USING (token)
WHERE token NOT IN (SELECT unnest(tokens) FROM ({TOKEN_INDEX})) GROUP BY token
"""

EMBEDDING_GAPS = f"""
SELECT product_id, category,
       CASE WHEN product_id NOT IN (SELECT product_id FROM product_vectors) THEN 'missing'
            WHEN vector IS NULL THEN 'malformed' WHEN list_dot_product(vector, vector) = 0 THEN 'zero' END AS problem
FROM products_catalog LEFT JOIN ({VALID_PRODUCT_VECTORS}) USING (product_id) WHERE problem IS NOT NULL
UNION ALL SELECT product_id, NULL, 'orphan' FROM product_vectors ANTI JOIN products_catalog USING (product_id)
"""
