"""Tests for exact search over vectors that are too dispersed to allow pruning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from shopsignal.operators.tiles import SearchItems, TilingConfig
from shopsignal.schemas import make_struct


def test_rows_sent_to_tiles_scale_linearly_with_input(spark):
    def count_rows_sent(num_rows):
        df = spark.range(num_rows).withColumn("cell", lit(0))
        tiling = TilingConfig(broadcast_bytes=0, items_per_tile=50, queries_per_tile=50)
        tile_sizes_df = SearchItems(df.toDF("item", "cell"), lit(8), tiling).match(
            df.toDF("query", "cell"),
            lambda items: lambda queries: [
                pa.table({"rows": [len(items) + len(queries)]})
            ],
            make_struct(rows=df.schema["id"].dataType),
        )
        return tile_sizes_df.agg(F.sum("rows")).first()[0]

    assert count_rows_sent(800) == 4 * count_rows_sent(200)
