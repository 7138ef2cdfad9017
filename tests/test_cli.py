"""End-to-end CLI tests covering the deployment lifecycle."""

import os
import shlex

import pytest

from mentionlake.cli import main
from mentionlake.schemas import CATALOG, MENTIONS, METRICS
from mentionlake.sources.database import Database
from mentionlake.sources.landed import LandedTables
from tests.compare import read_rows, sorted_tuples

SITE = "--social-site https://posts.example"


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Provide a CLI runner that expands `{tmp}` and `{data}` to directories and returns the output."""
    for config_file in read_rows(data_root / "sf0.001", "config_files"):
        (tmp_path / config_file["file_name"]).write_text(
            config_file["file_text"], encoding="utf-8"
        )

    def run_command(command: str, status: int = 0) -> str:
        argv = [
            arg.format(tmp=tmp_path, data=data_root / "sf0.001")
            for arg in shlex.split(command)
        ]
        assert main(argv) == status
        return "".join(capsys.readouterr())

    return run_command


def test_lifecycle_from_setup_to_dashboard_and_reset(spark, run, tmp_path):
    target = "--database {tmp}/db"
    coins = "--coins {tmp}/currencies.json"
    sources = "--sources {tmp}/sources.json"
    lexicon = "--lexicon {data}/sentiment_lexicon.parquet"
    log = "--log {tmp}/topics"
    database = Database(spark, str(tmp_path / "db"))

    run(f"setup {target} {coins}")
    assert "unchanged" in run(f"merge-catalog {target} {coins}")
    assert "WireDesk" in run(f"manifest {sources} {coins} --output {{tmp}}/manifest")
    assert "published" in run(
        f"publish --responses {{data}}/api_responses.parquet {log}"
    )

    run(
        f"stream {target} {sources} {log} {lexicon} {SITE} --checkpoint {{tmp}}/progress --drain"
    )
    streamed_rows = sorted_tuples(database.social.read())
    assert (
        streamed_rows
        and database.metrics.read().select("end_time").distinct().count() == 2
    )
    assert "duplicate_url" in run(f"ingest {target} {log} {lexicon} {SITE}")
    assert "nothing new" in run(f"ingest {target} {log} {lexicon} {SITE}")
    assert sorted_tuples(database.social.read()) == streamed_rows

    assert "stored" in run(
        f"load {target} --channel news --staged {{data}}/news_staging.parquet"
    )
    run(f"snapshot {target} --as-of 2024-02-03T00:00Z")
    run(f"backfill {target} --first 2024-02-03 --last 2024-02-04 --corrected")
    assert database.metrics.read().select("end_time").distinct().count() == 5
    assert "news_mentions/load=" in run(f"compact {target}")
    assert "refresh=" in run(f"export {target} --output {{tmp}}/panels")
    run("query totals --data {tmp}/db --as-of 2024-02-01 --save {tmp}/totals")
    assert spark.read.parquet(str(tmp_path / "totals")).first().social_count == len(
        streamed_rows
    )
    run("query totals --data {tmp}/db --save {tmp}/totals_now")
    assert spark.read.parquet(str(tmp_path / "totals_now")).first().social_count == 0
    assert "refresh=00000002" in run(
        f"dashboard {target} --output {{tmp}}/panels --drain"
    )
    assert run("old-refreshes --output {tmp}/panels").split() == [
        f"{tmp_path}/panels/refresh=00000001"
    ]

    run(f"reset {target} {coins}")
    assert database.news.read().isEmpty() and database.metrics.read().isEmpty()


def test_pipeline_run_followed_by_maintenance_commands(spark, run, tmp_path):
    target = "--database {tmp}/db"
    lexicon = "--lexicon {data}/sentiment_lexicon.parquet"
    staged = "--staged {data}/social_staging.parquet"
    run(f"setup {target} --coins {{tmp}}/currencies.json")
    responses = "--responses {data}/api_responses.parquet --log {tmp}/topics"
    assert "crypto_name" in run(
        f"run {target} {responses} {lexicon} {SITE} --wire-desk"
    )
    assert "outcome" in run(f"replay {target} {lexicon}")
    assert "new_mean" in run(f"rescore {target} {lexicon} --full-rules")
    run(f"engagement {target} {staged} --batch monday")
    run(f"load {target} --channel social {staged} --load monday")
    run(f"rollup {target} --batch monday")
    run(f"live overview {target} --checkpoint {{tmp}}/progress --drain")

    checks_sql = """
        SELECT (SELECT sum(news_count) FROM overview) = (SELECT count(crypto_id) FROM news_mentions),
            (SELECT sum(mentions) FROM daily_rollup)
                = (SELECT count(crypto_id) FROM social_mentions WHERE page_id IS NOT NULL),
            EXISTS (SELECT * FROM engagement WHERE action = 'inserted'),
            EXISTS (SELECT * FROM news_mentions WHERE topic = 'WireDesk')
    """
    assert run(f"sql {shlex.quote(checks_sql)} {target}").count("true") == 4


def test_jdbc_imported_database_supports_strict_loads(spark, run, data_root):
    url = "jdbc:derby:memory:existing"
    target = "--database {tmp}/db"
    tables = LandedTables(spark, str(data_root / "sf0.001"))
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    for schema in (CATALOG, *MENTIONS.values()):
        tables.scan(schema).write.jdbc(f"{url};create=true", schema.name)
    spark.createDataFrame(
        [], METRICS.ddl.replace("interval day to second", "string")
    ).write.jdbc(url, METRICS.name)

    assert f"social_mentions: {tables.social.count()} rows" in run(
        f"import {target} --jdbc-url {url}"
    )
    staged = "--channel news --staged {data}/news_staging.parquet"
    assert "too_long" in run(f"validate {target} {staged} --output {{tmp}}/validated")
    assert "item_pos" in run(f"load {target} {staged} --on-error abort_message")


def test_user_errors_are_reported_in_one_line(run):
    assert "does not exist" in run(
        "setup --database {tmp}/db --coins {tmp}/missing.json", status=1
    )
    assert "no table" in run("snapshot --database {tmp}/nowhere", status=1)
    assert "does not depend" in run(
        "query top_post --data {data} --as-of 2024-02-01", status=1
    )


def test_social_site_option_is_required(run):
    with pytest.raises(SystemExit):
        run(
            "ingest --database {tmp}/db --log {tmp}/topics --lexicon {data}/sentiment_lexicon.parquet"
        )
