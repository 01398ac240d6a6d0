"""Tests for warehouse tables, exports and checkpoints. Names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, desc, raise_error

from shopsignal import schemas, session, tables
from shopsignal.sources import csv_files, json_lines, queries
from shopsignal.sources import warehouse as warehouse_module
from shopsignal.sources.inspection import preview, row_count
from shopsignal.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, collect_sorted_rows, settings


def make_failing_df(spark):
    return spark.range(1).select(raise_error("stopped").cast("long").alias("id"))


def test_replace_creates_namespace_and_swaps_catalog_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's here", "shop_by_name")
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", original_df.select((col("id") + 10).alias("other")))
    assert collect_sorted_rows(spark.sql("SELECT other FROM shop_by_name.numbers")) == [
        (10,),
        (11,),
        (12,),
    ]
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(warehouse.read_previous("numbers"))
        == [(0,), (1,), (2,)]
    )


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3), note="first")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("numbers", make_failing_df(spark), note="second")
    assert (warehouse.read("numbers").count(), warehouse.properties("numbers")) == (
        3,
        {"note": "first"},
    )
    assert warehouse.replace("numbers", spark.range(5)).count() == 5


def test_tables_persist_independently_of_catalog(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    reopened = Warehouse(spark.newSession(), warehouse.root, "shop_reopened")
    assert reopened.read("numbers").count() == 3
    reopened.attach("numbers")
    assert reopened.spark.table("shop_reopened.numbers").count() == 3
    with pytest.raises(LookupError):
        reopened.read("absent")


def test_replace_rejects_table_not_owned_by_warehouse(spark, tmp_path):
    spark.range(2).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="is taken"):
        Warehouse(spark, tmp_path, "default").replace("precious", spark.range(5))
    assert spark.table("default.precious").count() == 2


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MERGED_AT_ONCE", 2)
    expected = {}
    for updates in [
        {"a": [1, 2], None: [3], "b": [4]},
        {"a": [5]},
        {None: [6, 7]},
        {},
        {"c": [8], "a": [9, 9]},
    ]:
        rows = [(key, value) for key in updates for value in updates[key]]
        warehouse.upsert(
            "lists", spark.createDataFrame(rows, "key string, value int"), ["key"]
        )
        expected |= updates
        assert_same_rows(
            warehouse.read("lists"),
            [(key, value) for key in expected for value in expected[key]],
        )
        assert (
            len({Path(file).parent for file in warehouse.read("lists").inputFiles()})
            <= 2
        )


def test_append_compacts_directories_without_losing_rows(spark, warehouse):
    for number in range(30):
        warehouse.append("numbers", spark.range(number, number + 1))
    assert (
        len({Path(file).parent for file in warehouse.read("numbers").inputFiles()})
        == 1 + 3 + 2
    )
    assert collect_sorted_rows(spark.table(f"{warehouse.namespace}.numbers")) == [
        (number,) for number in range(30)
    ]


def test_superseded_lists_only_unreferenced_directories(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(2))
    warehouse.append("numbers", spark.range(3))
    assert [Path(directory).name for directory in warehouse.superseded("numbers")] == [
        "v00000001"
    ]


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    df = spark.createDataFrame(
        [(' O"Neil, \\ Jr\n', date(2024, 1, 2), None, 0)],
        "a string, b date, c int, d int",
    )
    path = csv_files.export_csv(df.coalesce(1), tmp_path, ["b", "a", "c"])
    (part,) = Path(path).glob("part-*")
    with part.open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["b", "a", "c"],
            ["2024-01-02", ' O"Neil, \\ Jr\n', ""],
        ]


def test_read_csv_skips_header_once_per_file_across_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n  \nname\n" + "name\n\t\n \n" * 300)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        df = csv_files.read_csv(spark, f"{tmp_path}/*.csv", schemas.PRODUCT[:1])
        assert collect_sorted_rows(df.groupBy("product_id").count()) == [
            ("\t", 600),
            ("name", 600),
        ]


@pytest.mark.parametrize(
    "export", [csv_files.export_csv, json_lines.export_jsonl], ids=["csv", "jsonl"]
)
def test_export_overwrites_previous_export_and_rejects_unrelated_directory(
    spark, tmp_path, export
):
    export(spark.range(7_000, 7_003), tmp_path / "out")
    export(spark.range(8_000, 8_002), tmp_path / "out")
    content = "".join(part.read_text() for part in (tmp_path / "out").rglob("part-*"))
    assert (content.count("700"), content.count("800")) == (0, 2)
    with pytest.raises(FileExistsError):
        export(spark.range(1), tmp_path)


def test_empty_export_overwrites_previous_export_and_leaves_no_part_files(
    spark, tmp_path
):
    csv_files.export_csv(spark.range(3), tmp_path)
    path = csv_files.export_csv(spark.range(0), tmp_path)
    assert not list(Path(path).glob("part-*"))
    assert csv_files.read_csv(spark, str(tmp_path), spark.range(0).schema).isEmpty()


def test_jsonl_export_writes_nulls_and_survives_failed_overwrite(spark, tmp_path):
    path = json_lines.export_jsonl(
        spark.createDataFrame([(None, "", 7)], "a string, b string, c int"), tmp_path
    )
    with pytest.raises(Exception, match="stopped"):
        json_lines.export_jsonl(make_failing_df(spark), tmp_path)
    assert path == str(tmp_path)
    assert json.loads(
        "".join(part.read_text() for part in Path(path).glob("part-*"))
    ) == {"a": None, "b": "", "c": 7}


def test_row_count_and_preview(spark):
    df = spark.createDataFrame([(3,), (1,), (1,), (None,)], "id int")
    assert collect_sorted_rows(row_count(df, "id")) == [(4, 2)]
    assert preview(df, 3).count() == 3
    assert collect_sorted_rows(preview(df, 1, [desc("id")])) == [(3,)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in file
        for file in session.materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_steps_cleans_up_only_files_created_in_scope(spark):
    outer_df = session.materialize(spark.range(3))
    with session.short_lived_steps():
        scoped_file = Path(urlparse(session.materialize(outer_df).inputFiles()[0]).path)
        broadcast_file = Path(session.share(spark, [1, 2])._path)
        assert scoped_file.exists() and broadcast_file.exists()
    assert not scoped_file.parent.exists() and not broadcast_file.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert session.new_scratch_path(make_stub_session("local[2]"), "step").startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(make_stub_session("yarn"), "step")
