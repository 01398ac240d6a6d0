"""Test that deterministic queries match their reference SQL on the sample, edge-case and empty datasets."""

from __future__ import annotations

import pytest

from shopsignal.assistant import queries as assistant
from shopsignal.assistant import sql as assistant_sql
from shopsignal.catalog import queries as catalog
from shopsignal.cli import discover_queries
from shopsignal.customers import queries as customers
from shopsignal.customers import sql as customers_sql
from shopsignal.interest import queries as interest
from shopsignal.search import queries as search
from shopsignal.streaming import queries as streaming
from tests.helpers import assert_same_rows, run_sql

# These queries also return free-form text or keyed tokens, which are covered by each package's own tests.
QUERIES_WITH_PARTIAL_SQL = [
    (assistant.assistant_prompts, assistant_sql.PROMPT_PARTS),
    (assistant.recommend_batch, assistant_sql.RESPONSES_WITHOUT_TEXT),
    (streaming.recommend_stream, assistant_sql.RETRIEVED_PRODUCTS),
    (customers.profiles_masked, customers_sql.MASKED_PROFILES_WITHOUT_TOKENS),
]


def _cases(query_sql_pairs):
    return [
        pytest.param(query, sql, id=query.__name__) for query, sql in query_sql_pairs
    ]


@pytest.fixture
def archive_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


parametrize_archives = pytest.mark.parametrize(
    "archive_dir", ["sample", "odd", "empty"], indirect=True
)


@parametrize_archives
@pytest.mark.parametrize(("query", "sql"), _cases(QUERIES_WITH_PARTIAL_SQL))
def test_deterministic_columns_match_reference_sql(spark, archive_dir, query, sql):
    expected = run_sql(archive_dir, sql)
    assert_same_rows(query(spark, archive_dir).select(*expected.column_names), expected)
