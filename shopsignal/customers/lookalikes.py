"""Find customers who browse similar products, using MinHash buckets to avoid an all-pairs comparison.

Each customer is assigned to the buckets of their products with the lowest hashes (Broder, 1997). The more two
sets overlap, the more likely they are to share a bucket. A popular product's bucket is split into overlapping
chunks of bounded size. Buckets only generate candidate pairs; similarity is computed on the full sets.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from shopsignal.operators.arrays import to_numpy
from shopsignal.operators.joins import count_shared_elements, lookup_join
from shopsignal.operators.ordered import with_running_aggregate
from shopsignal.operators.topk import top_per_key
from shopsignal.session import materialize, repartition_across_cores

_MATCH_SCHEMA = "left string, right string, shared long, sizes long"
_MEMBERSHIPS_PER_BATCH = 2_000

# A large set counts as several memberships to bound the products per chunk, capped to leave room for other members.
_PRODUCTS_PER_MEMBERSHIP = 64
_MIN_MEMBERS = 16


def _top_matches_in_chunk(
    products: np.ndarray, lengths: np.ndarray, n: int
) -> np.ndarray:
    """Return stacked left indices, right indices and overlap counts, given the members' flattened product lists.

    Includes each member's top ``n`` matches, plus every pair where either member has no list, with an overlap of 0.
    """
    member_indices = np.repeat(np.arange(len(lengths)), lengths)
    _, products, member_counts = np.unique(
        products, return_inverse=True, return_counts=True
    )
    # Only products shared by at least two members can contribute to an overlap.
    columns = np.cumsum(member_counts > 1)
    is_shared = (member_counts > 1)[products]
    incidence = np.zeros((len(lengths), (member_counts > 1).sum()), np.float32)
    incidence[member_indices[is_shared], columns[products[is_shared]] - 1] = 1
    overlaps = incidence @ incidence.T
    np.fill_diagonal(overlaps, 0)
    similarity = overlaps / np.maximum(lengths[:, None] + lengths - overlaps, 1)
    top_indices = np.argpartition(-similarity, min(n, len(lengths) - 1), axis=1)[:, :n]
    pair_mask = np.logical_or.outer(lengths == 0, lengths == 0)
    np.put_along_axis(pair_mask, top_indices, True, axis=1)
    np.fill_diagonal(pair_mask, False)
    return np.stack([*np.nonzero(pair_mask), overlaps[pair_mask].astype(np.int64)])


def _find_top_matches(memberships: pa.Table, n: int) -> pa.Table:
    memberships = memberships.sort_by(
        [("piece", "ascending"), ("owner", "ascending")]
    ).combine_chunks()
    lengths = to_numpy(pc.list_value_length(memberships["products"]).fill_null(0))
    sizes = to_numpy(memberships["size"])
    products = to_numpy(
        memberships["products"].chunk(0).flatten().dictionary_encode().indices
    )
    offsets = np.append(0, np.cumsum(lengths))
    chunk_starts = np.unique(to_numpy(memberships["piece"]), return_index=True)[1]
    chunk_matches = [
        _top_matches_in_chunk(
            products[offsets[start] : offsets[end]], lengths[start:end], n
        )
        + [[start], [start], [0]]
        for start, end in pairwise([*chunk_starts, len(memberships)])
    ]
    left, right, overlaps = np.hstack(chunk_matches)
    customer_ids = {
        "left": memberships["owner"].take(left),
        "right": memberships["owner"].take(right),
    }
    return pa.table(
        customer_ids | {"shared": overlaps, "sizes": sizes[left] + sizes[right]}
    )


def _split_buckets(buckets: DataFrame, bucket_size: int) -> DataFrame:
    """Return ``(owner, size, piece)`` chunk memberships. Members in a chunk's last quarter also belong to the next."""
    weight = least(
        ceil(col("size") / _PRODUCTS_PER_MEMBERSHIP),
        lit(max(1, bucket_size // _MIN_MEMBERS)),
    )
    # Split in size and digest order: similarly sized sets can overlap most, and identical sets share a digest.
    memberships = with_running_aggregate(
        buckets.withColumn("seat", weight),
        ["element"],
        ["size", "digest", "owner"],
        ["seat"],
    )
    chunk_numbers = (
        ceil((col("seat") + offset) / bucket_size) for offset in (0, bucket_size // 4)
    )
    chunked = memberships.withColumn(
        "number", explode(array_distinct(array(*chunk_numbers)))
    )
    return chunked.select("owner", "size", xxhash64("element", "number").alias("piece"))


def find_lookalike_customers(
    events: DataFrame,
    n: int = 5,
    min_products: int = 5,
    buckets_per_customer: int = 16,
    bucket_size: int = 512,
    longest_list: int = 2048,
) -> DataFrame:
    """Find approximate top ``n`` Jaccard neighbours for each customer with at least ``min_products`` products.

    A neighbour can be missed, but candidates are ranked on exact overlap counts. Sets of up to
    ``longest_list`` products are compared by matrix multiplication within tasks, and larger ones by joins.
    """
    product_sets = materialize(
        events.select("customer_id", "product_id")
        .dropna()
        .distinct()
        .toDF("owner", "element")
    )
    customers = product_sets.groupBy("owner").agg(
        count("*").alias("size"), bit_xor(xxhash64("element")).alias("digest")
    )
    customers = materialize(customers.filter(col("size") >= min_products))
    small_sets = lookup_join(
        product_sets,
        customers.filter(col("size") <= longest_list),
        "owner",
        how="left_semi",
    )
    product_lists = small_sets.groupBy("owner").agg(
        collect_list("element").alias("products")
    )
    buckets = top_per_key(
        product_sets, ["owner"], [xxhash64("element")], buckets_per_customer
    ).join(customers, "owner")
    memberships = _split_buckets(buckets, bucket_size).join(
        product_lists, "owner", "left"
    )

    # Most chunks are tiny, so send them to Python in batches.
    num_batches = 1 + customers.count() * buckets_per_customer // _MEMBERSHIPS_PER_BATCH
    batches = repartition_across_cores(
        memberships.withColumn("pack", pmod("piece", lit(num_batches))), "pack"
    ).groupBy("pack")
    matches = materialize(
        batches.applyInArrow(
            lambda batch: _find_top_matches(batch, n), _MATCH_SCHEMA
        ).distinct()
    )
    pending_pairs = matches.filter("shared = 0").drop("shared")
    overlaps = matches.filter("shared > 0").unionByName(
        pending_pairs.join(
            count_shared_elements(pending_pairs, product_sets), ["left", "right"]
        )
    )

    scored = overlaps.withColumn(
        "similarity", col("shared") / (col("sizes") - col("shared"))
    )
    top_matches = top_per_key(scored, ["left"], [desc("similarity"), "right"], n)
    result = top_matches.select("left", "position", "right", "shared", "similarity")
    return result.toDF(
        "customer_id", "position", "lookalike_id", "shared_products", "similarity"
    )
