"""Resource usage tests for sending prompts to a model."""

from __future__ import annotations

from shopsignal.assistant.models import DRY_RUN_MODEL, generate_replies
from tests.usage import collect_stage_metrics


def test_prompts_are_repartitioned_across_all_tasks_without_sorting(spark):
    # The messages are synthetic test data.
    prompts = spark.range(200).selectExpr(
        "id AS request_id", "'Be brief.' AS system_message", "'Hi' AS user_message"
    )
    stages = collect_stage_metrics(
        spark, lambda: generate_replies(prompts, DRY_RUN_MODEL, "request_id")
    )
    assert max(stage.memory for stage in stages) == 0
    assert sum(stage.rows_shuffled for stage in stages) == 200
    assert stages[0].tasks == 4
