"""Run a scoring kernel between queries and the items in the cells they probe.

Similarity search is matrix arithmetic, so it runs in NumPy within tasks and only the top-scoring pairs are
emitted as rows. Spark co-locates queries and items on their shared ``cell`` column. Small item sets are broadcast.
Otherwise each cell is split into *tiles* of bounded size, each pairing one item block (``rack``) with one query
block (``lane``), so a cell with many items or many queries is spread across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextvars import copy_context
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DoubleType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shopsignal.operators.arrays import concat_ranges, split_by, to_numpy
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import top_per_key
from shopsignal.schemas import make_struct
from shopsignal.session import (
    materialize,
    share,
    repartition_across_cores,
    get_parallelism,
)

# A kernel preprocesses one cell's items, sorted by id, and returns a function that scores queries against them.
Kernel = Callable[[pa.Table], Callable[[pa.Table], Iterator[pa.Table]]]

# Scores are compared after rounding to six decimals.
SCORE_SCALE = 1e6
SCORE_STEP = 1 / SCORE_SCALE
NO_SCORE_THRESHOLD = float("-inf")

_MAX_GROWTH = 12
_MAX_TASKS = 1 << 15
# Tiles with fewer rows than this share tasks.
_MIN_ROWS_PER_TASK = 1 << 15
# Item block pairs vary in cost, so each core needs several to balance the load.
_ITEM_BLOCK_PAIRS_PER_CORE = 4


@dataclass(frozen=True)
class TilingConfig:
    """Limits that control how a search is partitioned. They never affect its results.

    Up to ``scan_items`` items are scored by brute force. Above that, grouping them for pruning may be faster.
    Tiles exceed ``items_per_tile`` and ``queries_per_tile`` only when there are more tiles than tasks, and never
    hold much more than ``tile_bytes`` of item data.
    """

    scan_items: int = 100_000
    broadcast_bytes: int = 128 << 20
    items_per_tile: int = 32_768
    queries_per_tile: int = 16_384
    tile_bytes: int = 96 << 20


class SearchItems:
    """Rows with ``item`` and ``cell`` columns, whose size is measured once and reused across searches.

    ``row_bytes`` is the in-memory size of each row within a task, excluding its id.
    """

    def __init__(
        self, rows: DataFrame, row_bytes: Column, tiling: TilingConfig
    ) -> None:
        row_size = (
            row_bytes.cast("long") + octet_length(col("item").cast("string")) + 16
        )
        self.rows, self.tiling = rows, tiling
        self.count, total_bytes = rows.agg(count("*"), F.sum(row_size)).first()
        self.is_small = (total_bytes or 0) <= tiling.broadcast_bytes
        self._most_per_tile = max(
            1, tiling.tile_bytes * self.count // (total_bytes or 1)
        )
        # The broadcast is created lazily. Capture the context so that it belongs to the scope that is active now.
        self._shared = cache(
            partial(
                copy_context().run, lambda: share(rows.sparkSession, rows.toArrow())
            )
        )

    def match(self, probes: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Run ``kernel`` for each query-cell pair in ``probes``.

        The probes and the items may be evaluated twice, so both should be cheap to compute.
        """
        if self.is_small:
            return _match_broadcast(probes, self._shared(), kernel, schema)
        return _match_tiled(
            probes, self.rows, kernel, schema, self.tiling, self._most_per_tile
        )

    def match_mutually(
        self, kernel: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Self-join each cell by running ``kernel`` on every item block and every unordered pair of blocks.

        A ``group`` is never split across blocks. Each row carries its block id in ``rack`` and the paired block's id
        in ``partner``. Items are replicated once per block in their cell, so blocks are as large as memory and the
        number of cores allow.
        """
        spark = self.rows.sparkSession
        groups = materialize(self.rows.groupBy("cell", "group").count())
        sizes = groups.groupBy("cell").agg(F.sum("count").alias("size"))
        target_tiles = max(
            get_parallelism(spark),
            _ITEM_BLOCK_PAIRS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        block_size = math.sqrt(
            (sizes.agg(F.sum(F.pow("size", 2))).first()[0] or 0) / (2 * target_tiles)
        )
        blocks = ceil(
            col("size")
            / min(max(block_size, self.tiling.items_per_tile), self._most_per_tile / 2)
        )
        num_tiles, shuffle_rows = (
            sizes.agg(F.sum(_triangular_number(blocks)), F.sum(blocks * col("size")))
            .fillna(1)
            .first()
        )
        first_tile = F.sum(_triangular_number(blocks)).over(
            Window.orderBy("cell")
        ) - _triangular_number(blocks)
        offset = F.sum("count").over(Window.partitionBy("cell").orderBy("group")) - col(
            "count"
        )
        grid = groups.join(sizes.withColumn("first_tile", first_tile), "cell").select(
            "cell",
            "group",
            "first_tile",
            blocks.alias("racks"),
            floor(offset * blocks / col("size")).alias("rack"),
        )

        assigned = lookup_join(
            self.rows, materialize(grid), "cell", "group", how="inner"
        )
        paired = assigned.withColumn(
            "partner", explode(sequence(lit(0), col("racks") - 1))
        )
        tile_id = (
            col("first_tile")
            + _triangular_number(greatest("rack", "partner"))
            + least("rack", "partner")
        )
        tiled = paired.select(
            *self.rows.drop("cell").columns,
            "rack",
            "partner",
            tile_id.cast("int").alias("tile"),
        )
        grouped = tiled.repartitionById(
            _choose_task_count(spark, num_tiles, shuffle_rows), "tile"
        ).groupBy("tile")
        return grouped.applyInArrow(lambda rows: kernel(rows), schema)


def _triangular_number(n: Column) -> Column:
    return shiftright(n * (n + 1), 1)


def _choose_task_count(spark: SparkSession, num_tiles: int, shuffle_rows: int) -> int:
    return min(
        num_tiles,
        max(get_parallelism(spark), shuffle_rows // _MIN_ROWS_PER_TASK),
        _MAX_TASKS,
    )


def _match_broadcast(
    probes: DataFrame, broadcast_items: Broadcast, kernel: Kernel, schema: StructType
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_by_cell = split_by(broadcast_items.value, "cell")
        get_scorer = lru_cache(maxsize=1)(
            lambda cell: kernel(items_by_cell[cell].sort_by("item"))
        )
        for batch in batches:
            for cell, queries in split_by(pa.table(batch), "cell").items():
                if cell in items_by_cell:
                    for hits in get_scorer(cell)(queries):
                        yield from hits.to_batches()

    return (
        repartition_across_cores(probes, "query")
        .sortWithinPartitions("cell")
        .mapInArrow(score_batches, schema)
    )


def _plan_tile_grid(
    probes: DataFrame, items: DataFrame, tiling: TilingConfig, max_items: int
) -> DataFrame:
    """Return each cell's block counts (``racks``, ``lanes``), ``first_tile`` id and shuffle size (``rows_sent``).

    A cell's queries are replicated to every item block, and its items to every query block. To limit replication,
    tiles are enlarged as long as they fit in memory and there is still one for every task.
    """
    item_counts, query_counts = (
        rows.groupBy("cell").count() for rows in (items, probes)
    )
    sizes = materialize(
        item_counts.toDF("cell", "items").join(
            query_counts.toDF("cell", "queries"), "cell"
        )
    )
    pairs = (
        sizes.agg(F.sum(col("items").cast("double") * col("queries"))).first()[0] or 0
    )
    tiles_per_task = pairs / (
        tiling.items_per_tile
        * tiling.queries_per_tile
        * get_parallelism(items.sparkSession)
    )
    growth = min(math.sqrt(max(1, tiles_per_task)), _MAX_GROWTH)
    item_blocks = ceil(col("items") / min(growth * tiling.items_per_tile, max_items))
    query_blocks = ceil(col("queries") / (growth * tiling.queries_per_tile))
    first_tile = (
        F.sum(item_blocks * query_blocks).over(Window.orderBy("cell"))
        - item_blocks * query_blocks
    )
    grid = sizes.select(
        "cell",
        item_blocks,
        query_blocks,
        first_tile,
        item_blocks * col("queries") + query_blocks * col("items"),
    )
    return materialize(grid.toDF("cell", "racks", "lanes", "first_tile", "rows_sent"))


def _match_tiled(
    probes: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: StructType,
    tiling: TilingConfig,
    max_items: int,
) -> DataFrame:
    """Split each cell into item blocks and query blocks, then run ``kernel`` on every combination (tile)."""
    probes = materialize(probes)
    grid = _plan_tile_grid(probes, items, tiling, max_items)
    num_tiles, shuffle_rows = (
        grid.agg(F.sum(col("racks") * col("lanes")), F.sum("rows_sent"))
        .fillna(1)
        .first()
    )
    num_tasks = _choose_task_count(items.sparkSession, num_tiles, shuffle_rows)

    def group_by_tile(
        rows: DataFrame, key: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        replicated = lookup_join(rows, grid, "cell", how="inner").select(
            "*",
            pmod(xxhash64(key), col(f"{block_col}s")).alias(block_col),
            explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )
        tile_id = (col("first_tile") + col("rack") * col("lanes") + col("lane")).cast(
            "int"
        )
        tiled = replicated.select(
            *(col(name).alias(name) for name in rows.columns), tile_id.alias("tile")
        )
        return tiled.repartitionById(num_tasks, "tile").groupBy("tile")

    empty_result = to_arrow_schema(schema).empty_table()

    def score_tile(queries: pa.Table, item_block: pa.Table) -> pa.Table:
        if not len(queries) or not len(item_block):
            return empty_result
        return pa.concat_tables(
            kernel(item_block.sort_by("item"))(queries.combine_chunks())
        )

    query_tiles = group_by_tile(probes, "query", "lane", "rack")
    item_tiles = group_by_tile(items, "item", "rack", "lane")
    return query_tiles.cogroup(item_tiles).applyInArrow(score_tile, schema)


def hit_schema(queries: DataFrame, items: DataFrame) -> StructType:
    """Return the output schema of ``select_top_hits``."""
    return make_struct(
        query=queries.schema["query"].dataType,
        item=items.schema["item"].dataType,
        score=DoubleType(),
        is_last=BooleanType(),
    )


def select_top_hits(
    scores: np.ndarray, queries: pa.Table, item_ids: pa.ChunkedArray
) -> pa.Table:
    """Return each query's top ``depth`` items scoring at least its ``floor``. May overwrite ``scores`` in place.

    Ties in the rounded score go to the lower column index. ``is_last`` marks the hit at rank ``depth``.
    """
    depths = to_numpy(queries["depth"])
    thresholds = to_numpy(queries["floor"])[:, None]
    if thresholds.min() > NO_SCORE_THRESHOLD:
        candidates = np.flatnonzero((scores >= thresholds - SCORE_STEP).any(axis=0))
        scores = scores.take(candidates, axis=1)
        item_ids = item_ids.take(candidates)
    num_items = scores.shape[1]
    k = min(int(depths.max()), num_items)
    # Pack both sort keys into one number: the rounded score minus a fraction proportional to the column index.
    tiebreak_step = 0.5 ** num_items.bit_length()
    scores *= SCORE_SCALE
    scores += 0.5
    np.floor(scores, out=scores)
    scores -= np.arange(num_items) * tiebreak_step
    scores.partition(num_items - k, axis=1)
    top_keys = np.sort(scores[:, num_items - k :], axis=1)[:, ::-1]

    ranks = np.arange(1, k + 1)
    rounded = np.ceil(top_keys) + 0.0
    is_hit = (ranks <= depths[:, None]) & (rounded / SCORE_SCALE >= thresholds)
    item_idx = ((rounded - top_keys)[is_hit] / tiebreak_step).astype(np.int64)
    return pa.table(
        {
            "query": queries["query"].take(np.nonzero(is_hit)[0]),
            "item": item_ids.take(item_idx),
            "score": rounded[is_hit] / SCORE_SCALE,
            "is_last": (ranks == depths[:, None])[is_hit],
        }
    )


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to integers in units of ``SCORE_STEP``."""
    return np.floor(scores * SCORE_SCALE + 0.5).astype(np.int64)


def truncate_hits(
    hits: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``hits`` up to its depth, and a mask of the hits ranked exactly at that depth.

    ``hits`` has three rows: query indices, item indices in id order, and scores from ``quantize_scores``.
    """
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    remaining_slots = depths[hits[0]] - concat_ranges(1, np.bincount(hits[0]))
    return hits[:, remaining_slots >= 0], remaining_slots[remaining_slots >= 0] == 0


def build_hit_table(
    hits: np.ndarray, is_last: np.ndarray, queries: pa.Table, item_ids: pa.Array
) -> pa.Table:
    """Convert the output of ``truncate_hits`` to a table with the same schema as ``select_top_hits`` returns."""
    id_columns = {
        "query": queries["query"].take(hits[0]),
        "item": item_ids.take(hits[1]),
    }
    return pa.table({**id_columns, "score": hits[2] / SCORE_SCALE, "is_last": is_last})


def with_score_thresholds(queries: DataFrame, kth_hits: DataFrame) -> DataFrame:
    """Set each query's score threshold (``floor``) to the highest score among its rank-k hits, if it has any."""
    thresholds = kth_hits.groupBy("query").agg(F.max("score").alias("floor"))
    return (
        queries.drop("floor")
        .join(thresholds, "query", "left")
        .fillna(NO_SCORE_THRESHOLD, ["floor"])
    )


def rank_hits(hits: DataFrame, k: int, deduplicate: bool = False) -> DataFrame:
    """Merge the hits from all tiles into the top ``k`` per query, as ``(query, position, item, score)``.

    Set ``deduplicate`` if an item can appear in several tiles, to keep only its highest score for each query.
    """
    if deduplicate:
        hits = hits.groupBy("query", "item").agg(F.max("score").alias("score"))
    ranked = top_per_key(
        hits.select("query", "item", "score"), ["query"], [desc("score"), "item"], k
    )
    return ranked.select("query", "position", "item", "score")
