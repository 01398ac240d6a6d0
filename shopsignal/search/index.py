"""Build and maintain the persisted search index of products and their description embeddings."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopsignal.functions.times import to_utc, timestamp_literal
from shopsignal.schemas import PRODUCT_COLUMNS
from shopsignal.search.embedders import Embedder, Search, TokenCountEmbedder
from shopsignal.session import materialize, owned_by, ensure_min_partitions
from shopsignal.sources.warehouse import Warehouse
from shopsignal.tables import PRODUCT_INDEX

# Per-row metadata: whether the last build or sync embedded the row, the timestamp of the catalog version it was
# embedded for, and its cell assignment (large dense indexes only).
TRACKING_COLUMNS = ("embedded_now", "embedded_at", "placement")


@dataclass(frozen=True)
class ProductIndex:
    """Embedded catalog ``rows`` and their ``embedder``, which must also be used to embed queries."""

    rows: DataFrame
    embedder: Embedder
    _searches: Mapping[int, Search] = field(default_factory=dict)

    def prepared(self, k: int) -> ProductIndex:
        """Return a copy of this index with a prebuilt, reusable top-``k`` search."""
        return replace(self, _searches={k: self._prepare(k)})

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` hits as ``(query, position, item, score)`` for embedded rows keyed by ``query``."""
        return (self._searches.get(k) or self._prepare(k, queries))(queries)

    def _prepare(self, k: int, only_queries: DataFrame | None = None) -> Search:
        return self.embedder.prepare(
            self.rows.withColumnRenamed("product_id", "item"), k, only_queries
        )


def build_transient_index(
    catalog: DataFrame, embedder: Embedder = TokenCountEmbedder()
) -> ProductIndex:
    """Build an index for a single job, materialized to scratch space because a search reads it several times."""
    return ProductIndex(
        materialize(embedder.embed_text(ensure_min_partitions(catalog), "description")),
        embedder,
    )


def open_index(
    warehouse: Warehouse, embedder: Embedder = TokenCountEmbedder()
) -> ProductIndex:
    """Load the persisted index, raising ``ValueError`` if it was not built with ``embedder``."""
    df = warehouse.read(PRODUCT_INDEX)
    stored_embedder_name = warehouse.properties(PRODUCT_INDEX)["embedding"]
    if stored_embedder_name != embedder.name:
        raise ValueError(
            f"The index holds {stored_embedder_name} vectors, which cannot be used with {embedder.name}."
        )
    return ProductIndex(df, embedder)


class LiveIndex:
    """Index cache for long-running jobs. Prepares each version once and releases the previous one."""

    def __init__(self, warehouse: Warehouse, embedder: Embedder, k: int) -> None:
        self._warehouse = warehouse
        self._embedder = embedder
        self._k = k
        self._resources = ExitStack()
        self._version = None
        self._index = None

    def current(self) -> ProductIndex:
        """Return the prepared index, reloading it if the table version has changed."""
        if (version := self._warehouse.version(PRODUCT_INDEX)) != self._version:
            self.close()
            with owned_by(self._resources):
                self._version, self._index = version, open_index(
                    self._warehouse, self._embedder
                ).prepared(self._k)
        return self._index

    def close(self) -> None:
        """Release the cached version's broadcast variables and scratch directories."""
        self._version = None
        self._resources.close()


def get_synced_catalog_time(warehouse: Warehouse) -> datetime | None:
    """Return the timestamp of the catalog version the index was last synced to, if one was recorded."""
    catalog_time_iso = warehouse.properties(PRODUCT_INDEX).get("catalog_time")
    return datetime.fromisoformat(catalog_time_iso) if catalog_time_iso else None


def _validate_primary_key(catalog: DataFrame) -> None:
    violation = (
        catalog.groupBy("product_id")
        .count()
        .filter("count > 1 OR product_id IS NULL")
        .first()
    )
    if violation is not None:
        raise ValueError(
            f"product_id must be unique and not null, but {violation[1]} rows have {violation[0]!r}."
        )


def _embed_catalog(
    catalog: DataFrame, embedder: Embedder, catalog_time: datetime | None
) -> DataFrame:
    embedded_at = (
        timestamp_literal(catalog_time) if catalog_time else lit(None).cast("timestamp")
    )
    return embedder.embed_text(catalog, "description").withColumns(
        {"embedded_now": lit(True), "embedded_at": embedded_at}
    )


def _write_index(
    warehouse: Warehouse,
    df: DataFrame,
    embedder: Embedder,
    catalog_time: datetime | None,
) -> None:
    index_rows = embedder.arrange(
        df.withColumnRenamed("product_id", "item")
    ).withColumnRenamed("item", "product_id")
    catalog_time_iso = catalog_time and to_utc(catalog_time).isoformat()
    warehouse.replace(
        PRODUCT_INDEX,
        index_rows,
        embedding=embedder.name,
        catalog_time=catalog_time_iso,
    )


def build_index(
    warehouse: Warehouse,
    catalog: DataFrame,
    embedder: Embedder = TokenCountEmbedder(),
    rebuild: bool = False,
) -> ProductIndex:
    """Embed the catalog's descriptions and persist the index. Reuse an existing index unless ``rebuild`` is set."""
    if rebuild or not warehouse.exists(PRODUCT_INDEX):
        _validate_primary_key(catalog)
        _write_index(warehouse, _embed_catalog(catalog, embedder, None), embedder, None)
    return open_index(warehouse, embedder)


def switch_embedder(warehouse: Warehouse, embedder: Embedder) -> ProductIndex:
    """Re-embed the indexed products with ``embedder``, unless the index already uses it.

    The old index keeps serving queries until the new one is complete.
    """
    existing = warehouse.read(PRODUCT_INDEX)
    if warehouse.properties(PRODUCT_INDEX)["embedding"] != embedder.name:
        catalog = existing.select(*PRODUCT_COLUMNS, "description")
        catalog_time = get_synced_catalog_time(warehouse)
        _write_index(
            warehouse,
            _embed_catalog(catalog, embedder, catalog_time),
            embedder,
            catalog_time,
        )
    return open_index(warehouse, embedder)


def sync_index(
    warehouse: Warehouse,
    catalog: DataFrame,
    embedder: Embedder = TokenCountEmbedder(),
    catalog_time: datetime | None = None,
) -> ProductIndex:
    """Sync the index to match a full rebuild from ``catalog``, embedding only new or changed descriptions.

    Inserts, updates and deletes are committed atomically; until then, readers see the previous index.
    """
    existing = open_index(warehouse, embedder).rows.select(
        "product_id",
        "description",
        *embedder.columns,
        lit(False).alias("embedded_now"),
        "embedded_at",
    )
    joined = materialize(catalog.join(existing, ["product_id", "description"], "left"))
    _validate_primary_key(joined)
    needs_embedding = col("embedded_now").isNull()
    newly_embedded = _embed_catalog(
        joined.filter(needs_embedding).select(*catalog.columns), embedder, catalog_time
    )
    _write_index(
        warehouse,
        newly_embedded.unionByName(joined.filter(~needs_embedding)),
        embedder,
        catalog_time,
    )
    return open_index(warehouse, embedder)
