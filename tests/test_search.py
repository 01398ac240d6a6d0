"""Test search above the broadcast threshold, persisted indexes and custom embedding models."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shopsignal import schemas, tables
from shopsignal.browsing.queries import recent_activity
from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.merchandising.picks import taste_recommendations
from shopsignal.merchandising.sql import TASTE_RECOMMENDATIONS
from shopsignal.operators.tiles import TilingConfig
from shopsignal.search import cell_index, queries, sql, vector_search
from shopsignal.search.embedders import TRIGRAM_MODEL, ModelEmbedder, TokenCountEmbedder
from shopsignal.search.index import (
    TRACKING_COLUMNS,
    build_index,
    open_index,
    switch_embedder,
    sync_index,
    build_transient_index,
)
from shopsignal.search.text_search import attach_hits
from shopsignal.sources.archive import Archive
from tests.helpers import assert_same_rows, to_pandas, collect_sorted_rows, run_sql

NO_BROADCAST = TilingConfig(
    scan_items=0, broadcast_bytes=0, items_per_tile=12, queries_per_tile=60
)
LARGE_SCALE_TILINGS = {
    "tiled cells": NO_BROADCAST,
    "broadcast cells": TilingConfig(scan_items=0, items_per_tile=40),
    "tiled scan": TilingConfig(
        broadcast_bytes=0, items_per_tile=25, queries_per_tile=150
    ),
}
parametrize_large_scale_tilings = pytest.mark.parametrize(
    "tiling", LARGE_SCALE_TILINGS.values(), ids=LARGE_SCALE_TILINGS
)

PRODUCTS = [
    ("p_1", "Acme Wide Leg", "denim", "Wide Leg", "Acme", 59.9),
    ("p_2", "Birch Polo", "tops", "Polo", "Birch", 1234.5),
    ("p_3", "Plain Boots", "footwear", "Boots", None, None),
]


def build_catalog(spark, products):
    return with_descriptions(spark.createDataFrame(products, schemas.PRODUCT))


@parametrize_large_scale_tilings
def test_vector_search_is_exact(spark, data_dir, tiling):
    archive = Archive(spark, data_dir)
    hits = vector_search.nearest_products(
        archive.searches(), archive.product_vectors(), tiling=tiling
    )
    assert_same_rows(hits, run_sql(data_dir, sql.VECTOR_HITS))


@parametrize_large_scale_tilings
def test_search_within_categories_is_exact(spark, data_dir, tiling):
    archive = Archive(spark, data_dir)
    hits = vector_search.similar_products(
        archive.product_vectors(), archive.products(), tiling=tiling
    )
    assert_same_rows(hits, run_sql(data_dir, sql.NEIGHBOURS_IN_CATEGORY))


@parametrize_large_scale_tilings
def test_search_with_exclusions_is_exact(spark, data_dir, tiling):
    archive = Archive(spark, data_dir)
    activity = recent_activity(spark, data_dir)
    hits = taste_recommendations(
        activity, archive.product_vectors(), archive.products(), tiling=tiling
    )
    assert_same_rows(hits, run_sql(data_dir, TASTE_RECOMMENDATIONS))


@parametrize_large_scale_tilings
def test_duplicate_listing_grouping_is_exact(spark, data_dir, tiling):
    groups = vector_search.group_duplicate_listings(
        Archive(spark, data_dir).product_vectors(), tiling=tiling
    )
    assert_same_rows(groups, run_sql(data_dir, sql.LISTING_GROUPS))


@parametrize_large_scale_tilings
def test_text_search_is_exact(spark, data_dir, tiling):
    hits = queries.product_search(spark, data_dir, TokenCountEmbedder(tiling))
    assert_same_rows(hits, run_sql(data_dir, sql.TEXT_HITS))


@pytest.fixture
def clumps(spark):
    """Return eight tight clusters of 50 vectors each."""
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(8, 16)), 50, axis=0) + rng.normal(
        scale=0.02, size=(400, 16)
    )
    return spark.createDataFrame(
        enumerate(points.tolist()), "item int, vector array<double>"
    )


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), *LARGE_SCALE_TILINGS.values()],
    ids=["broadcast scan", *LARGE_SCALE_TILINGS],
)
def test_deduplicated_product_uses_highest_listing_score(spark, tiling):
    def make_unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))] + [
            0.0
        ] * 62

    rows = [
        *((f"p_{i:02d}", make_unit_vector(60 - i)) for i in range(61)),
        ("p_99", make_unit_vector(-30)),
    ]
    vectors = spark.createDataFrame(rows, schemas.PRODUCT_VECTOR)
    searches = spark.createDataFrame([(1, None, make_unit_vector(0))], schemas.SEARCH)
    hits = vector_search.nearest_distinct_products(
        searches, vectors, vector_search.group_duplicate_listings(vectors), 3, tiling
    )
    assert_same_rows(hits, [(1, 1, "p_00", 1.0, 61), (1, 2, "p_99", 0.866025, 1)])


def test_empty_catalog_returns_empty_hit_lists(spark):
    searches = spark.createDataFrame([("polo",)], "text string")
    assert collect_sorted_rows(
        attach_hits(searches, "text", build_transient_index(build_catalog(spark, [])))
    ) == [("polo", ())]


def test_approximate_search_recall_is_at_least_90_percent(spark, data_dir, warehouse):
    actual = to_pandas(queries.vector_topk_approx(spark, data_dir, warehouse.root))
    from_clause = f"FROM ({sql.VALID_QUERY_VECTORS}) a, ({sql.VALID_PRODUCT_VECTORS}) b"
    nonzero_norms = "list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector) > 0"
    ground_truth = to_pandas(
        run_sql(
            data_dir,
            f"SELECT query_id, product_id, {sql.COSINE} AS exact {from_clause} WHERE {nonzero_norms}",
        )
    )
    top_k_thresholds = ground_truth.groupby("query_id").exact.apply(
        lambda scores: scores.nlargest(10).min()
    )

    joined = actual.merge(ground_truth, validate="one_to_one")
    joined = joined.sort_values(
        ["query_id", "score", "product_id"], ascending=[True, False, True]
    )
    assert list(joined.position) == list(range(1, 11)) * len(top_k_thresholds)
    np.testing.assert_allclose(joined.score, joined.exact, atol=1e-6)
    assert (joined.exact >= joined.query_id.map(top_k_thresholds)).mean() >= 0.9


def test_approximate_search_reuses_index_and_prunes_cells(spark, sample_dir, warehouse):
    baseline = queries.vector_topk_approx(spark, sample_dir, warehouse.root)
    version = warehouse.version(cell_index.VECTOR_INDEX)
    queries.vector_topk_approx(spark, sample_dir, warehouse.root)
    assert warehouse.version(cell_index.VECTOR_INDEX) == version
    cells = warehouse.read(cell_index.VECTOR_INDEX)
    searches = Archive(spark, sample_dir).searches()
    tiled = cell_index.search_approximate(
        cells, searches, tiling=TilingConfig(broadcast_bytes=0, queries_per_tile=60)
    )
    assert_same_rows(tiled, baseline)
    zero_slack = cell_index.search_approximate(cells, searches, slack=0)
    assert (
        zero_slack.count() == baseline.count()
        and to_pandas(zero_slack).score.sum() < to_pandas(baseline).score.sum()
    )


def test_exact_search_reuses_cell_index_until_vectors_change(
    spark, sample_dir, odd_dir, warehouse
):
    queries.vector_topk_approx(spark, sample_dir, warehouse.root)
    version = warehouse.version(cell_index.VECTOR_INDEX)
    for input_dir in (sample_dir, odd_dir):
        assert_same_rows(
            queries.vector_topk(spark, input_dir, warehouse.root),
            run_sql(input_dir, sql.VECTOR_HITS),
        )
        assert (warehouse.version(cell_index.VECTOR_INDEX) == version) == (
            input_dir == sample_dir
        )


def test_switch_embedder_is_atomic_and_idempotent(spark, warehouse):
    build_index(warehouse, build_catalog(spark, PRODUCTS))
    with pytest.raises(Exception, match="one finite vector per text"):
        switch_embedder(warehouse, ModelEmbedder("broken", lambda: lambda texts: []))
    assert (
        open_index(warehouse).rows.count()
        == switch_embedder(warehouse, TRIGRAM_MODEL).rows.count()
        == 3
    )
    version = warehouse.version(tables.PRODUCT_INDEX)
    switch_embedder(warehouse, TRIGRAM_MODEL)
    assert warehouse.version(tables.PRODUCT_INDEX) == version


def test_semantic_search_matches_brute_force(spark, data_dir):
    products = to_pandas(
        with_descriptions(Archive(spark, data_dir).products())
    ).sort_values("product_id")
    searches = to_pandas(Archive(spark, data_dir).searches()).sort_values("query_id")

    def embed_normalized(texts):
        embeddings = TRIGRAM_MODEL.load()(list(texts.fillna("")))
        return embeddings / np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-300
        )

    scores = np.round(
        embed_normalized(searches.query_text)
        @ embed_normalized(products.description).T,
        6,
    )
    top_k_indices = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    actual = to_pandas(queries.semantic_product_search(spark, data_dir)).sort_values(
        ["query_id", "position"]
    )
    assert list(actual.product_id) == list(
        products.product_id.to_numpy()[top_k_indices].ravel()
    )


@pytest.mark.parametrize("product_id", ["p_1", None])
def test_build_index_rejects_duplicate_or_null_keys(spark, warehouse, product_id):
    with pytest.raises(ValueError, match="unique and not null"):
        build_index(
            warehouse, build_catalog(spark, [*PRODUCTS, (product_id, *PRODUCTS[1][1:])])
        )
    assert not warehouse.exists(tables.PRODUCT_INDEX)


def test_existing_index_is_reused_only_with_same_embedder(spark, warehouse):
    build_index(warehouse, build_catalog(spark, PRODUCTS))
    assert build_index(warehouse, build_catalog(spark, PRODUCTS[:1])).rows.count() == 3
    with pytest.raises(ValueError, match="token-counts"):
        build_index(warehouse, build_catalog(spark, PRODUCTS), TRIGRAM_MODEL)
    assert (
        "embedding"
        in build_index(
            warehouse, build_catalog(spark, PRODUCTS), TRIGRAM_MODEL, rebuild=True
        ).rows.columns
    )


def test_sync_embeds_only_new_or_changed_descriptions(spark, warehouse):
    embedded_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        embedded_count.add(len(texts))
        return [[len(text), text.count("9")] for text in texts]

    model = ModelEmbedder("lengths", lambda: encode)
    build_index(warehouse, build_catalog(spark, PRODUCTS), model)
    repriced = (*PRODUCTS[0][:5], 49.0)
    renamed = ("p_2", "Renamed", *PRODUCTS[1][2:])
    updated_catalog = build_catalog(
        spark, [repriced, renamed, ("p_4", "New", "tops", "Tank", "Birch", 9.0)]
    )

    synced = sync_index(warehouse, updated_catalog, model).rows
    assert embedded_count.value == 3 + 2
    assert collect_sorted_rows(synced.select("product_id", "embedded_now")) == [
        ("p_1", True),
        ("p_2", False),
        ("p_4", True),
    ]
    assert (
        sync_index(warehouse, updated_catalog, model)
        .rows.where("embedded_now")
        .isEmpty()
    )
    assert embedded_count.value == 3 + 2
    assert_same_rows(
        synced.drop(*TRACKING_COLUMNS),
        build_transient_index(updated_catalog, model).rows,
    )


def test_failed_sync_preserves_previous_index(spark, warehouse):
    model = ModelEmbedder(
        "fragile",
        lambda: lambda texts: [[np.nan if "Tank" in text else 1.0] for text in texts],
    )
    before = collect_sorted_rows(
        build_index(warehouse, build_catalog(spark, PRODUCTS), model).rows
    )
    with pytest.raises(Exception, match="one finite vector per text"):
        sync_index(
            warehouse,
            build_catalog(spark, [("p_4", "New", "tops", "Tank", "Birch", 9.0)]),
            model,
        )
    assert collect_sorted_rows(open_index(warehouse, model).rows) == before
