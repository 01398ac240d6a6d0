"""Tests that sketches, lookalikes and clusters stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shopsignal.browsing import queries as browsing
from shopsignal.browsing.sketches import find_heavy_hitters
from shopsignal.browsing.sql import EXACT_SHOPPER_REACH, EXACT_VALUE_COUNTS
from shopsignal.customers import queries as customers
from shopsignal.customers.lookalikes import find_lookalike_customers
from shopsignal.customers.segments import customer_segments
from shopsignal.customers.sql import ALL_CUSTOMER_OVERLAPS
from shopsignal.operators.kmeans import cluster
from shopsignal.search import queries as search
from shopsignal.search.sql import VALID_PRODUCT_VECTORS
from shopsignal.sources.archive import Archive
from tests.helpers import assert_same_rows, to_pandas, run_sql


def test_shopper_reach(spark, data_dir):
    exact = to_pandas(run_sql(data_dir, EXACT_SHOPPER_REACH))
    approx = to_pandas(browsing.shopper_reach_approx(spark, data_dir))
    joined = approx.merge(
        exact, on=["brand", "event_day", "event_count"], suffixes=("", "_exact")
    )
    assert len(joined) == len(exact) == len(approx)
    assert (
        (joined.shoppers - joined.shoppers_exact).abs()
        <= np.maximum(0.05 * joined.shoppers_exact, 2)
    ).all()


def test_dwell_quantiles(spark, data_dir):
    views_sql = "FROM clickstream_events WHERE event_type = 'view' AND duration_seconds IS NOT NULL"
    exact = run_sql(
        data_dir,
        f"SELECT category, list(duration_seconds) AS seconds {views_sql} GROUP BY 1",
    ).to_pylist()
    approx = {
        row.category: row
        for row in browsing.dwell_quantiles_approx(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for group in exact:
        row, seconds = approx[group["category"]], np.array(group["seconds"])
        assert (row.views, row.min_seconds, row.max_seconds) == (
            len(seconds),
            seconds.min(),
            seconds.max(),
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in seconds
            assert (seconds < value).sum() <= (quantile + 0.005) * row.views + 1
            assert (seconds <= value).sum() >= (quantile - 0.005) * row.views - 1


def test_heavy_hitters(spark, data_dir):
    exact = to_pandas(run_sql(data_dir, EXACT_VALUE_COUNTS))
    approx = to_pandas(browsing.heavy_hitters_approx(spark, data_dir))
    joined = exact.merge(approx, how="left")
    frequency = joined.true_rows / joined.total_rows
    is_reported = joined.estimated_rows.notna()
    assert is_reported.sum() == len(approx)
    assert (
        is_reported[frequency >= 0.005].all()
        and not is_reported[frequency < 0.004].any()
    )
    assert (
        (joined.estimated_rows - joined.true_rows).abs() <= 0.001 * joined.total_rows
    )[is_reported].all()


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 251 = 1 THEN 'light' ELSE string(id) END AS value"
    (row,) = find_heavy_hitters(
        spark.range(0, 600_000, numPartitions=12).selectExpr(value_expr), ["value"]
    ).collect()
    assert (row.value, row.total_rows) == ("heavy", 600_000)
    assert abs(row.estimated_rows - 3000) <= 600


def check_similarity_ratio(approx: pd.DataFrame, data_dir: str) -> float:
    exact = to_pandas(run_sql(data_dir, ALL_CUSTOMER_OVERLAPS))
    assert len(approx.merge(exact, validate="one_to_one")) == len(approx)
    ranked = approx.sort_values(["similarity", "lookalike_id"], ascending=[False, True])
    assert (ranked.groupby("customer_id").cumcount() + 1 == ranked.position).all()
    exact_top_k = exact.sort_values("similarity").groupby("customer_id").tail(5)
    return approx.similarity.sum() / exact_top_k.similarity.sum()


def test_lookalikes_reach_90_percent_of_optimal_similarity(spark, data_dir):
    assert (
        check_similarity_ratio(
            to_pandas(customers.lookalike_customers_approx(spark, data_dir)), data_dir
        )
        >= 0.9
    )


def test_lookalike_overlaps_stay_exact_with_capped_buckets_and_oversized_sets(
    spark, sample_dir
):
    lookalikes_df = find_lookalike_customers(
        Archive(spark, sample_dir).raw_events(), bucket_size=32, longest_list=24
    )
    assert check_similarity_ratio(to_pandas(lookalikes_df), sample_dir) >= 0.9


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    costs = []
    for rng in map(np.random.default_rng, range(5)):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(100):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(sq_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def check_centroids(
    points: pd.DataFrame, labels: pd.Series, distances: pd.Series, k: int, slack: float
):
    assert sorted(labels.index) == sorted(points.index)
    assert set(labels) <= set(range(k))
    points = points.loc[labels.index]
    centroids = points.groupby(labels).mean()
    assigned_distances = np.linalg.norm(
        points.to_numpy() - centroids.loc[labels].to_numpy(), axis=1
    )
    np.testing.assert_allclose(distances, assigned_distances, atol=1e-7)
    nearest_distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.98
    if len(points.drop_duplicates()) >= 400:
        assert len(centroids) == k
        assert (assigned_distances**2).sum() <= (1 + slack) * best_kmeans_cost(
            points.to_numpy(), k
        )
    return centroids


def test_product_style_clusters(spark, data_dir, warehouse):
    valid_vectors = to_pandas(run_sql(data_dir, VALID_PRODUCT_VECTORS))
    points = pd.DataFrame(np.stack(valid_vectors.vector), valid_vectors.product_id)
    points = points.div(np.linalg.norm(points, axis=1), axis=0).dropna()
    actual = to_pandas(
        search.product_vector_clusters(spark, data_dir, warehouse.root)
    ).set_index("product_id")
    centroids = check_centroids(
        points, actual.cluster_id, actual.distance, 16, slack=0.1
    )
    assert (
        actual.cluster_size == actual.cluster_id.map(actual.cluster_id.value_counts())
    ).all()
    stored_centroids = to_pandas(warehouse.read("product_style_centres")).sort_values(
        "cluster_id"
    )
    np.testing.assert_allclose(np.stack(stored_centroids.centre), centroids, atol=1e-9)


def test_customer_segments(spark, data_dir):
    events = to_pandas(
        run_sql(data_dir, "SELECT customer_id, category FROM clickstream_events")
    ).dropna()
    category_shares = pd.crosstab(
        events.customer_id, events.category, normalize="index"
    )
    actual = to_pandas(customers.customer_segments(spark, data_dir)).set_index(
        "customer_id"
    )
    centroids = check_centroids(
        category_shares, actual.segment, actual.distance, 8, slack=0.25
    )
    assert actual.event_count.to_dict() == events.customer_id.value_counts().to_dict()
    for segment, top_category in set(zip(actual.segment, actual.lead_category)):
        assert centroids.loc[segment, top_category] == pytest.approx(
            centroids.loc[segment].max()
        )


@pytest.mark.parametrize("distinct", [1, 3])
def test_kmeans_with_fewer_distinct_points_than_clusters(spark, distinct):
    rows = [(i, [1.0 + i % distinct, 1.0]) for i in range(12)]
    assignments_df, centroids_df = cluster(
        spark.createDataFrame(rows, "id int, vector array<double>"), "id", 8
    )
    assert centroids_df.count() == distinct
    assert_same_rows(
        assignments_df.select("distance", "cluster_size"), [(0.0, 12 // distinct)] * 12
    )


def test_segments_do_not_depend_on_partitioning(spark, sample_dir):
    events_df = Archive(spark, sample_dir).raw_events()
    assert_same_rows(
        customer_segments(events_df.repartition(7)), customer_segments(events_df)
    )
