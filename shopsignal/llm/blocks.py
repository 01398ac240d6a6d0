"""Aggregate hashed features, such as anchors and signatures, over the corpus and map the totals back to documents.

A text has about as many features as words, so one row per feature would shuffle many times the corpus size.
Instead, documents are partitioned into blocks of a few megabytes. Each block pre-aggregates its features and
sends them to reducer groups as packed arrays. The totals are returned in the same order, without keys.

Up to ``fan_out`` blocks need one shuffle in each direction. More blocks use a tree aggregation: each level
routes on one digit of a feature's group ID and aggregates again. This keeps the arrays long at any corpus
size and limits skew, as no group receives more than ``fan_out`` copies of even the most common feature.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from shopsignal.llm.frames import (
    repartition_by_id,
    group_by_partition_id,
    row_bytes,
    estimate_num_partitions,
)
from shopsignal.llm.words import counts_to_bounds, argsort_hashes, mix, run_start_mask
from shopsignal.session import materialize

_REQUEST_SCHEMA = "block int, sender int, keys binary, values binary, routes binary"
_RESPONSE_SCHEMA = "block int, sender int, totals binary"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. They affect the query plan but never the result."""

    block_bytes: int = 8 << 20
    fan_out: int = 1024


class Features(NamedTuple):
    """64-bit ``keys`` with integer ``values``. ``routes`` are secondary hashes that select the reducer group.

    Two features are treated as equal if they reach the same group and have the same key.
    """

    keys: np.ndarray
    values: np.ndarray
    routes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray | None = None) -> Features:
        """Create features routed by a hash of their keys. ``values`` defaults to 1 per feature."""
        return cls(
            keys, np.ones(len(keys), np.int64) if values is None else values, mix(keys)
        )


# Maps a block's features to their corpus-wide totals. Requires exactly the features the block sent, in any order.
TotalsFn = Callable[[Features], np.ndarray]


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers by byte plane, omitting high-order planes that are all zero."""
    num_planes = max(1, (int(numbers.view(np.uint64).max()).bit_length() + 7) // 8)
    return bytes([num_planes]) + zstandard.compress(
        numbers.view(np.uint8).reshape(-1, 8).T[:num_planes].tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        numbers[:, i] = plane
    return numbers.view(np.uint64).ravel()


def _decode_features(requests: pa.Table) -> tuple[Features, list[int]]:
    """Return the concatenated features of all requests and the feature count of each request."""
    key_deltas, values, routes = (
        list(map(_decompress_ints, requests[name].to_pylist()))
        for name in Features._fields
    )
    keys = np.concatenate(list(map(np.cumsum, key_deltas)))
    return Features(
        keys, np.concatenate(values).view(np.int64), np.concatenate(routes)
    ), list(map(len, key_deltas))


def _build_messages(
    receivers: Sequence[int], sender: int, **payloads: list[bytes]
) -> pa.Table:
    header = {
        "block": pa.array(receivers, pa.int32()),
        "sender": pa.array([sender] * len(receivers), pa.int32()),
    }
    return pa.table(
        header
        | {name: pa.array(packed, pa.binary()) for name, packed in payloads.items()}
    )


@dataclass(frozen=True)
class _Aggregation:
    """Tree aggregation with ``how`` over ``fan ** levels`` groups, which compare the top ``key_bits`` bits of keys."""

    how: np.ufunc
    key_bits: int
    fan: int
    levels: int

    def _combined(self, features: Features) -> tuple[Features, np.ndarray]:
        """Aggregate by key, returning the distinct features in key order and each input's index among them."""
        order = argsort_hashes(features.keys)
        keys, values, routes = (column[order] for column in features)
        is_run_start = run_start_mask(keys)
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        return (
            Features(
                keys[run_starts],
                self.how.reduceat(values, run_starts),
                np.minimum.reduceat(routes, run_starts),
            ),
            inverse,
        )

    def _digits(self, features: Features) -> np.ndarray:
        return (features.routes % self.fan).astype(np.min_scalar_type(self.fan))

    def send(self, block_id: int, level: int, features: Features) -> pa.Table:
        """Build one request for each next-level group that any of the features route to."""
        distinct, _ = self._combined(features)
        digits = self._digits(distinct)
        order = np.argsort(digits, kind="stable")
        keys, values, routes = (column[order] for column in distinct)
        levels_left = self.levels - level - 1
        routes = routes // self.fan % self.fan**levels_left
        if not levels_left:
            keys >>= np.uint64(64 - self.key_bits)
        bounds = counts_to_bounds(np.bincount(digits))
        used_digits = np.flatnonzero(np.diff(bounds))
        chunks = [slice(bounds[digit], bounds[digit + 1]) for digit in used_digits]
        stride = self.fan**level
        return _build_messages(
            block_id + (used_digits - block_id // stride % self.fan) * stride,
            block_id,
            keys=[
                _compress_ints(np.diff(keys[chunk], prepend=np.uint64(0)))
                for chunk in chunks
            ],
            values=[_compress_ints(values[chunk]) for chunk in chunks],
            routes=[_compress_ints(routes[chunk]) for chunk in chunks],
        )

    def receive(self, responses: pa.Table, features: Features) -> np.ndarray:
        """Decode each feature's total from the responses to ``send``."""
        distinct, inverse = self._combined(features)
        totals = np.empty(len(distinct.keys), np.int64)
        if len(totals):
            decoded = np.concatenate(
                list(
                    map(
                        _decompress_ints,
                        responses.sort_by("sender")["totals"].to_pylist(),
                    )
                )
            )
            totals[np.argsort(self._digits(distinct), kind="stable")] = decoded.view(
                np.int64
            )
        return totals[inverse]

    def answer(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return a response with the totals for each request, addressed to its sender."""

        def build_responses(
            key: tuple, received: pa.Table, totals_fn: TotalsFn
        ) -> pa.Table:
            features, sizes = _decode_features(received)
            totals = np.split(totals_fn(features), np.cumsum(sizes)[:-1])
            return _build_messages(
                received["sender"].to_pylist(),
                key[0].as_py(),
                totals=list(map(_compress_ints, totals)),
            )

        def compute_local_totals(features: Features) -> np.ndarray:
            distinct, inverse = self._combined(
                features._replace(keys=features.keys << (64 - self.key_bits))
            )
            return distinct.values[inverse]

        def reduce_requests(key, received):
            return build_responses(key, received, compute_local_totals)

        def forward_requests(key, received):
            return self.send(key[0].as_py(), level, _decode_features(received)[0])

        def relay_responses(key, received, responses):
            return build_responses(
                key, received, functools.partial(self.receive, responses)
            )

        def group_by_block(df: DataFrame) -> GroupedData:
            return group_by_partition_id(df, "block", self.fan**self.levels)

        if level == self.levels:
            return group_by_block(requests).applyInArrow(
                reduce_requests, _RESPONSE_SCHEMA
            )
        responses = self.answer(
            group_by_block(requests).applyInArrow(forward_requests, _REQUEST_SCHEMA),
            level + 1,
        )
        return (
            group_by_block(requests)
            .cogroup(group_by_block(responses))
            .applyInArrow(relay_responses, _RESPONSE_SCHEMA)
        )


class FeatureTotals(NamedTuple):
    """The corpus-wide totals of the features that each block sent."""

    number: int
    answers: DataFrame
    aggregation: _Aggregation


class DocumentBlocks:
    """Documents hash-partitioned into blocks on the required ``doc_id`` and ``text`` columns.

    Block assignment is deterministic, so a retried task produces the same features. All passes over the blocks
    within one action reuse a single shuffle of the text. If duplicates of one row would exceed the block size,
    the rows are assigned unique IDs, materialized, and partitioned on those IDs instead.
    """

    def __init__(
        self, documents: DataFrame, layout: PartitionConfig = PartitionConfig()
    ) -> None:
        row_hash = xxhash64("doc_id", "text")
        hash_stats = documents.groupBy(row_hash).agg(
            F.sum(row_bytes()).alias("bytes"), count("*").alias("n")
        )
        size_bytes, max_duplicate_bytes = hash_stats.selectExpr(
            "sum(bytes)", "max(if(n > 1, bytes, 0))"
        ).first()
        if size_bytes and max_duplicate_bytes > layout.block_bytes:
            documents = materialize(
                documents.withColumn("block", monotonically_increasing_id())
            )
            row_hash = xxhash64("block")
        target_blocks = estimate_num_partitions(
            documents, size_bytes or 0, layout.block_bytes
        )
        self._levels = max(1, math.ceil(math.log(target_blocks, layout.fan_out)))
        self._fan = math.ceil(target_blocks ** (1 / self._levels))
        self._count = self._fan**self._levels
        self._tally_numbers = itertools.count()
        self._rows = documents.withColumn(
            "block", pmod(row_hash, lit(self._count)).cast("int")
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *feature_totals: FeatureTotals,
    ) -> DataFrame:
        """Apply ``func(block, *totals_fns)`` to each block, with one ``TotalsFn`` per entry in ``feature_totals``."""
        blocks = group_by_partition_id(self._rows, "block", self._count)
        if not feature_totals:
            return blocks.applyInArrow(lambda block: func(block), schema)
        decoders = {
            totals.number: totals.aggregation.receive for totals in feature_totals
        }

        def apply_with_totals(block, responses):
            responses_by_id = {
                agg_id: responses.filter(pc.field("tally") == agg_id)
                for agg_id in decoders
            }
            return func(
                block,
                *(
                    functools.partial(decoders[agg_id], responses_by_id[agg_id])
                    for agg_id in decoders
                ),
            )

        responses = functools.reduce(
            DataFrame.union, (totals.answers for totals in feature_totals)
        )
        return blocks.cogroup(
            group_by_partition_id(responses, "block", self._count)
        ).applyInArrow(apply_with_totals, schema)

    def tally(
        self,
        extract_features: Callable[..., Features],
        how: np.ufunc,
        *feature_totals: FeatureTotals,
        key_bits: int = 64,
    ) -> FeatureTotals:
        """Aggregate ``extract_features(block, *totals_fns)`` over the corpus with ``how``, such as ``np.add``.

        Lowering ``key_bits`` shrinks the shuffle, but hash collisions will occasionally merge different features.
        Collisions occur within a group, which holds about as many features as a block.
        """
        aggregation = _Aggregation(how, key_bits, self._fan, self._levels)

        def build_requests(block: pa.Table, *totals_fns: TotalsFn) -> pa.Table:
            return aggregation.send(
                block["block"][0].as_py(), 0, extract_features(block, *totals_fns)
            )

        agg_id = next(self._tally_numbers)
        responses = aggregation.answer(
            self.apply(build_requests, _REQUEST_SCHEMA, *feature_totals)
        ).withColumn("tally", lit(agg_id))
        # A dedicated shuffle lets later passes reuse the responses without recomputing the aggregation.
        return FeatureTotals(
            agg_id, repartition_by_id(responses, "block", self._count), aggregation
        )
