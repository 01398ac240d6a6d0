"""Test scheduled jobs on hand-written landing files, with interruptions and reruns. All people and chats are synthetic."""

from __future__ import annotations

import json
import os
import re
from datetime import date

import pytest

from shopsignal import cli, tables
from shopsignal.catalog.history import published_changes
from shopsignal.plans.scheduled import run_scheduled_job
from shopsignal.sources.warehouse import Warehouse
from shopsignal.streaming.jobs import StreamJob
from tests.helpers import assert_same_rows, at, collect_sorted_rows
from tests.landing_files import PRODUCTS_CSV, land_later_events

EXPECTED_TABLE_SIZES = [
    (tables.BRONZE_EVENTS, 1, 4, 4),
    (tables.BRONZE_PRODUCTS, 1, 3, 3),
    (tables.SILVER_EVENTS, 1, 4, 4),
    (tables.GOLD_INTEREST, 1, 2, 1),
    (tables.BRONZE_PROFILES, 2, 1, 1),
    (tables.GOLD_CATALOG, 2, 3, 3),
    (tables.PRODUCT_INDEX, 2, 3, 3),
]


def silver_prices(warehouse):
    return collect_sorted_rows(
        warehouse.read(tables.SILVER_EVENTS)
        .filter("product_id = 'p_00001'")
        .select("event_id", "price")
    )


def run_until_table_update(table, job):
    """Run ``job`` and interrupt it just before it updates ``table``."""
    run, append = StreamJob.run, Warehouse.append

    def raise_if_target(table_name):
        if table_name == table:
            raise InterruptedError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(
            StreamJob, "run", lambda self: raise_if_target(self.table) or run(self)
        )
        patch.setattr(
            Warehouse,
            "append",
            lambda *args, **kwargs: raise_if_target(args[1]) or append(*args, **kwargs),
        )
        job()


def test_search_setup_runs_only_after_refresh_and_reruns_are_idempotent(
    warehouse, landing
):
    run_until_table_update(
        tables.GOLD_INTEREST, lambda: run_scheduled_job(warehouse, landing)
    )
    assert not warehouse.exists(tables.BRONZE_PROFILES)
    assert_same_rows(run_scheduled_job(warehouse, landing), EXPECTED_TABLE_SIZES)
    assert (
        collect_sorted_rows(published_changes(warehouse).select("change_type"))
        == [("insert",)] * 3
    )
    assert_same_rows(run_scheduled_job(warehouse, landing), EXPECTED_TABLE_SIZES)
    assert published_changes(warehouse).isEmpty()


def test_catalog_changes_are_captured_and_synced_to_index(warehouse, landing):
    run_scheduled_job(warehouse, landing)
    (landing / "products_catalog.csv").write_text(
        PRODUCTS_CSV.replace("59.9", "").replace("p_00003", "p_00004")
    )
    run_scheduled_job(warehouse, landing)
    changes = published_changes(warehouse).select("product_id", "change_type")
    assert collect_sorted_rows(changes) == [
        ("p_00001", "update"),
        ("p_00003", "delete"),
        ("p_00004", "insert"),
    ]
    index = warehouse.read(tables.PRODUCT_INDEX).select("product_id", "embedded_now")
    assert collect_sorted_rows(index) == [
        ("p_00001", True),
        ("p_00002", False),
        ("p_00004", True),
    ]


def test_cli_end_to_end_from_landing_files_to_reply(
    spark, warehouse, landing, tmp_path
):
    land_later_events(landing)
    requests = tmp_path / "requests.json"
    requests.write_text(
        json.dumps(
            {
                "request_id": 1,
                "messages": [{"role": "user", "content": "c_00001 jeans"}],
            }
        )
    )
    cli.main(["scheduled", "--landing", str(landing), "--target", warehouse.root])
    cli.main(
        [
            "recommend",
            "--target",
            warehouse.root,
            f"--requests={requests}",
            "--format=json",
            "--as-of=2024-01-31",
        ]
    )
    response = warehouse.read("assistant_responses").first()
    hints = (
        "Interests: denim, tops, footwear. Brands: Acme, Birch. Styles: Wide Leg, Polo"
    )
    assert response.search_text == f"c_00001 jeans. {hints}"
    assert "- search None (None, $None)" in response.system_message
    assert response.reply.startswith("Hello Ann!")


def test_cli_accepts_custom_models_and_limits(spark, warehouse, landing, tmp_path):
    requests = tmp_path / "requests.json"
    requests.write_text(
        json.dumps(
            {
                "request_id": 1,
                "messages": [{"role": "user", "content": "c_00001 jeans"}],
            }
        )
    )
    scheduled_args = ["scheduled", f"--landing={landing}", f"--target={warehouse.root}"]
    embedder_arg = "--embedder=shopsignal.search.embedders:TRIGRAM_MODEL"
    cli.main(scheduled_args)
    cli.main(["switch-embedder", scheduled_args[-1], embedder_arg])
    cli.main([*scheduled_args, embedder_arg])
    recommend_args = [
        "recommend",
        scheduled_args[-1],
        f"--requests={requests}",
        "--format=json",
        "--as-of=2024-01-31",
    ]
    with pytest.raises(ValueError, match="cannot be used with token-counts"):
        cli.main(recommend_args)
    model_arg = "--model=shopsignal.assistant.models:DRY_RUN_MODEL"
    cli.main(
        [
            *recommend_args,
            embedder_arg,
            model_arg,
            "--top-n=1",
            "--hours=24",
            "--num-results=2",
        ]
    )
    response = warehouse.read("assistant_responses").first()
    assert (
        response.search_text
        == "c_00001 jeans. Interests: denim. Brands: Acme. Styles: Wide Leg"
    )
    assert (len(response.retrieved), response.origin, response.broken_rule) == (
        2,
        "offline",
        "first_name",
    )


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "top_categories" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "top_categories",
            "--archive",
            odd_dir,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() > 0
