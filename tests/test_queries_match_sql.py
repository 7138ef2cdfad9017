"""Consistency tests for queries and their reference DuckDB SQL definitions."""

import pytest

from mentionlake.queries import all_queries, sql_definitions

QUERIES = all_queries()
SQL = sql_definitions()


def test_every_sql_definition_has_registered_query():
    assert set(SQL) <= set(QUERIES)
