"""Tests for exact deduplication, checked against grouping in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from mentionlake.llm import exact_dedup
from mentionlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from mentionlake.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.compare import assert_matches_sql, sorted_tuples
from tests.llm.corpus import documents, edge_case_rows

ROWS = [
    *edge_case_rows(),
    *((n, "The Same" if n % 2 else "tHE sAME") for n in range(100, 400)),
    *((n, f"a long common beginning, and then {n % 150}") for n in range(400, 700)),
    *[
        (399, "the same"),
        (100, "the same"),
        (None, "the same"),
        (None, "no id"),
        (701, "É"),
        (702, "é"),
    ],
]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference(spark, keep, choose):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        canonical_id = choose(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            expected[
                doc_id,
                canonical_id,
                len(ids),
                i == ids.index(canonical_id),
                hashlib.sha256(content).hexdigest(),
            ] += 1
    assert (
        Counter(sorted_tuples(find_exact_duplicates(documents(spark, ROWS), keep)))
        == expected
    )


def test_skewed_group_spans_range_partitions_without_python_udfs(
    spark, monkeypatch, capsys
):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup, "materialize", lambda df: captured_dfs.append(df) or df
    )
    find_exact_duplicates(
        spark.range(4000).selectExpr(
            "id AS doc_id", "IF(id % 4 = 0, string(id), 'x') AS text"
        )
    )
    partition_sizes = captured_dfs[0].groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 1600
    captured_dfs[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(
        spark, [(2, "a"), (1, "A"), (1, "A"), (3, None), (4, ""), (5, "b")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(deduped_df, "doc_id", "text") == [
        (1, "A"),
        (3, None),
        (5, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, samples):
    assert_matches_sql(exact_duplicates(spark, samples), samples, EXACT_DUPLICATES_SQL)
