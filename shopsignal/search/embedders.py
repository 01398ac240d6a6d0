"""Text embedders: sparse token counts by default, or dense vectors from a user-supplied model."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    transform,
    when,
)

from shopsignal.functions.text import tokenize
from shopsignal.functions.vectors import norm
from shopsignal.operators.arrays import to_list_array
from shopsignal.operators.cells import place
from shopsignal.operators.dense_search import DenseSearch
from shopsignal.operators.sparse_search import SparseSearch
from shopsignal.operators.tiles import TilingConfig
from shopsignal.session import materialize, repartition_across_cores

# Encodes a batch of texts as one vector per text, all with the same dimension.
Encoder = Callable[[list[str]], ArrayLike]

# Takes embedded rows keyed by ``query`` and returns ``(query, position, item, score)``.
Search = Callable[[DataFrame], DataFrame]


class Embedder(Protocol):
    """Interface for embedding text and searching the resulting vectors.

    ``name`` is stored with the index to prevent mixing vectors from different embedders.
    """

    name: str
    columns: ClassVar[tuple[str, ...]]

    def embed_text(self, df: DataFrame, text_col: str) -> DataFrame:
        """Embed ``text_col`` and add the result as ``columns``. Nulls are treated as empty strings."""

    def arrange(self, items: DataFrame) -> DataFrame:
        """Prepare embedded rows keyed by ``item`` for storage, adding ``placement`` if it speeds up searches."""

    def prepare(
        self, items: DataFrame, k: int, only_queries: DataFrame | None = None
    ) -> Search:
        """Build a reusable top-``k`` search over ``items``, optionally specialized for ``only_queries``."""


@dataclass(frozen=True)
class TokenCountEmbedder:
    """Bag-of-words embedder producing sorted distinct ``tokens`` and their ``counts``. Matching is lexical only."""

    tiling: TilingConfig = TilingConfig()
    name: str = "token-counts"
    columns: ClassVar[tuple[str, ...]] = ("tokens", "counts")

    def embed_text(self, df: DataFrame, text_col: str) -> DataFrame:
        # Run-length encode the sorted tokens: each count is the distance between consecutive run ends.
        words, ends = col("_words"), col("_ends")
        run_ends = transform(
            words, lambda word, i: when(~word.eqNullSafe(get(words, i + 1)), i)
        )
        tokenized = df.withColumn("_words", sort_array(tokenize(col(text_col))))
        return tokenized.withColumn("_ends", array_compact(run_ends)).select(
            *df.columns,
            transform(ends, lambda end: words[end]).alias("tokens"),
            transform(
                ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))
            ).alias("counts"),
        )

    def arrange(self, items: DataFrame) -> DataFrame:
        return items

    def prepare(
        self, items: DataFrame, k: int, only_queries: DataFrame | None = None
    ) -> Search:
        l2_norm = norm(col("counts"))
        search = SparseSearch(
            items.withColumn("norm", l2_norm), k, self.tiling, only_queries
        )
        return lambda queries: search.nearest(queries.withColumn("norm", l2_norm))


@dataclass(frozen=True)
class ModelEmbedder:
    """Embedder that adds a dense ``embedding`` column using a user-supplied model.

    ``load`` is called once per task and returns the encoder. Results are materialized eagerly to scratch
    space so that downstream steps never repeat inference.
    """

    name: str
    load: Callable[[], Encoder]
    batch_size: int = 256
    tiling: TilingConfig = TilingConfig()
    columns: ClassVar[tuple[str, ...]] = ("embedding",)

    def embed_text(self, df: DataFrame, text_col: str) -> DataFrame:
        name = self.name
        load_model = self.load
        batch_size = self.batch_size

        @arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load_model()
            for texts in batches:
                for start in range(0, len(texts), batch_size):
                    chunk = texts[start : start + batch_size].to_pylist()
                    vectors = np.asarray(encode(chunk), np.float32)
                    if (
                        vectors.ndim != 2
                        or len(vectors) != len(chunk)
                        or not np.isfinite(vectors).all()
                    ):
                        raise ValueError(
                            f"Model {name} must return one finite vector per text."
                        )
                    yield to_list_array(vectors)

        return materialize(
            repartition_across_cores(df).withColumn(
                "embedding", embed(coalesce(text_col, lit("")))
            )
        )

    def arrange(self, items: DataFrame) -> DataFrame:
        if items.count() <= self.tiling.scan_items:
            return items
        cell_assignments = place(
            _rename_embedding_to_vector(items.select("item", "embedding")), self.tiling
        )
        return items.join(cell_assignments.drop("vector"), "item")

    def prepare(
        self, items: DataFrame, k: int, only_queries: DataFrame | None = None
    ) -> Search:
        search = DenseSearch(_rename_embedding_to_vector(items), tiling=self.tiling)
        return lambda queries: search.nearest(_rename_embedding_to_vector(queries), k)


def _rename_embedding_to_vector(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("embedding", "vector")


def _hash_trigrams(texts: list[str], size: int = 256) -> np.ndarray:
    vectors = np.zeros((len(texts), size))
    for vector, text in zip(vectors, texts):
        padded = f" {' '.join(text.casefold().split())} "
        hashes = np.array(
            [zlib.crc32(padded[i : i + 3].encode()) for i in range(len(padded) - 2)],
            np.int64,
        )
        np.add.at(vector, hashes % size, np.where(hashes >> 31, 1, -1))
    return vectors


def _count_token_trigrams(texts: list[str], size: int = 256) -> np.ndarray:
    vectors = np.zeros((len(texts), size))
    for vector, text in zip(vectors, texts):
        padded = f" {' '.join(re.findall('[A-Za-z0-9]+', text)).lower()} "
        char_codes = np.frombuffer(padded.encode(), np.uint8).astype(np.int64)
        buckets = (
            (char_codes[:-2] * 31 + char_codes[1:-1]) * 31 + char_codes[2:]
        ) % size
        vector += np.bincount(buckets[char_codes[1:-1] != ord(" ")], minlength=size)
    return vectors


# Offline substitutes for a language model. They tolerate misspellings but do not match synonyms.
# TOKEN_TRIGRAM_MODEL only uses trigrams within ASCII tokens, so it ignores word order.
TRIGRAM_MODEL = ModelEmbedder("hashed-trigrams-256", lambda: _hash_trigrams)
TOKEN_TRIGRAM_MODEL = ModelEmbedder("token-trigrams-256", lambda: _count_token_trigrams)
