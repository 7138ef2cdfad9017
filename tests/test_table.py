"""Tests for persistent tables and scratch tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from mentionlake.operators.filters import filter_since
from mentionlake.scratch import materialize, scratch_path, scratch_scope
from mentionlake.sources.table import Table
from tests.build import NOON, ago, make_df
from tests.compare import sorted_tuples

SCHEMA = "id bigint, fetch_date timestamp_ntz"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, by_day=True).create()


def rows(spark, *row_ids):
    return make_df(spark, SCHEMA, [(n, ago(days=n)) for n in row_ids])


def ids(df):
    return [n for (n,) in sorted_tuples(df, "id")]


def test_append_fails_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path), SCHEMA).append(rows(spark, 1))


def test_named_load_is_idempotent_after_compaction(spark, table):
    table.append(rows(spark, 1), "first")
    table.append(rows(spark, 2))
    table.compact()
    table.append(rows(spark, 1), "first")
    assert ids(table.read()) == [1, 2]
    assert ids(table.read_load("first")) == [1]
    assert len(table.superseded()) == 2
    assert table.next_id() == 3


def test_rejects_path_traversal_in_load_name(spark, table):
    with pytest.raises(ValueError):
        table.append(rows(spark, 1), "../elsewhere")


def test_truncate_preserves_reader_snapshot_and_schema(spark, table):
    table.append(rows(spark, 1))
    snapshot_df = table.read()
    table.truncate()
    assert ids(snapshot_df) == [1]
    assert table.read().isEmpty()
    assert table.read().dtypes == snapshot_df.dtypes


def test_failed_replace_preserves_data_and_can_be_retried(spark, table):
    table.append(rows(spark, 1, 2))
    failing_df = table.read().selectExpr(
        "IF(id = 2, raise_error('lost'), id) AS id", "fetch_date"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "rewrite")
    assert ids(table.read()) == [1, 2]
    table.replace(table.read().selectExpr("id * 10 AS id", "fetch_date"), "rewrite")
    assert ids(table.read()) == [10, 20]


def test_read_ignores_loads_without_success_marker(spark, table):
    no_marker_writer = rows(spark, 5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(
        f"{table.path}/load=00000001-add-crashed/fetch_day=2024-01-26"
    )
    assert table.read().isEmpty()
    table.append(rows(spark, 5), "crashed")
    assert ids(table.read()) == [5]


def test_upsert_cleanup_drops_only_own_superseded_loads(spark, table):
    table.replace(rows(spark, 1, 2))
    reopened_table = Table(spark, table.path, SCHEMA, by_day=True)
    for row_id in (2, 3, 4):
        reopened_table.upsert(make_df(spark, SCHEMA, [(row_id, NOON)]), ["id"])
        reopened_table.drop_own_superseded(keep=2)
    assert sorted_tuples(table.read(), "id", "fetch_date")[:2] == [
        (1, ago(days=1)),
        (2, NOON),
    ]
    load_numbers = sorted(path.name[5:13] for path in Path(table.path).glob("load=*"))
    assert load_numbers == ["00000001", "00000003", "00000004"]


def test_time_filter_prunes_day_partitions(spark, table):
    table.append(rows(spark, 0, 1, 2, 3))
    # Corrupt an out-of-range partition so the read fails unless it is pruned.
    for file in Path(table.path).glob("*/fetch_day=2024-01-28/*.parquet"):
        file.write_bytes(b"not parquet")
    assert ids(filter_since(table.read(), "fetch_date", NOON, timedelta(days=1))) == [
        0,
        1,
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(rows(spark, 1))
    with scratch_scope(spark):
        file = Path(materialize(rows(spark, 2)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert ids(outer_df) == [1]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
