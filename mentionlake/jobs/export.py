"""Export the dashboard as JSON for a serving layer.

Each refresh writes `<output_dir>/refresh=<number>/<panel>/` and commits with a `_SUCCESS` marker next
to the panels. The highest-numbered committed refresh supersedes all earlier ones, so readers switch
to all seven new panels atomically.
"""

import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mentionlake.functions.times import utc_now
from mentionlake.operators.filters import filter_posts, filter_since
from mentionlake.operators.ranking import top_row
from mentionlake.operators.unions import union_all
from mentionlake.plans.dashboard import build_panels
from mentionlake.plans.tallies import (
    LONGEST_WINDOW,
    merge_aggregates,
    all_time_metrics,
    aggregate_mentions,
    trailing_metrics,
)
from mentionlake.scratch import materialize, scratch_scope
from mentionlake.session import run_in_parallel
from mentionlake.sources.database import Database, DatabaseSnapshot
from mentionlake.sources.files import Files
from mentionlake.sources.table import Load

_REFRESH_DIR_PATTERN = re.compile(r"refresh=(\d+)")
_HIGH_WATER_MARK_PATTERN = re.compile(r"through\.(\d+)\.(\d+)")

# The table stores the all-time aggregates, plus top-post candidates in rows with a null channel.
_POST_COLUMNS = ("id", "url", "score", "is_post")
_PANEL_AGGREGATES_SCHEMA = (
    "channel string, crypto_id bigint, day date, count bigint, positive bigint, negative bigint,"
    " sentiment_sum decimal(25,4), scored bigint, id bigint, url string, score int, is_post boolean"
)


def _list_refresh_dirs(files: Files, output_dir: str) -> dict[int, str]:
    matches = filter(
        None, map(_REFRESH_DIR_PATTERN.fullmatch, files.children(output_dir))
    )
    return {int(match[1]): f"{output_dir}/{match[0]}" for match in matches}


def get_current_refresh_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory of the latest committed refresh."""
    files = Files(spark, output_dir)
    for _, refresh_dir in sorted(
        _list_refresh_dirs(files, output_dir).items(), reverse=True
    ):
        if files.exists(f"{refresh_dir}/_SUCCESS"):
            return refresh_dir
    raise FileNotFoundError(f"no dashboard has been exported to {output_dir}")


def list_superseded_refresh_dirs(spark: SparkSession, output_dir: str) -> list[str]:
    """List the refresh directories older than the current one, for a retention job to delete."""
    refresh_dirs = [
        path
        for _, path in sorted(
            _list_refresh_dirs(Files(spark, output_dir), output_dir).items()
        )
    ]
    return refresh_dirs[
        : refresh_dirs.index(get_current_refresh_dir(spark, output_dir))
    ]


def _publish_panels(
    catalog: DataFrame,
    aggregates: DataFrame,
    posts: DataFrame,
    as_of: datetime,
    output_dir: str,
    compat: bool,
) -> dict[str, DataFrame]:
    spark = catalog.sparkSession
    files = Files(spark, output_dir)
    refresh_dir = f"{output_dir}/refresh={max(_list_refresh_dirs(files, output_dir), default=0) + 1:08d}"

    def write_panel(name: str, panel: DataFrame) -> DataFrame:
        panel.write.json(f"{refresh_dir}/{name}", ignoreNullFields=False)
        return spark.read.schema(panel.schema).json(f"{refresh_dir}/{name}")

    with scratch_scope(spark):
        panels = build_panels(catalog, materialize(aggregates), posts, as_of, compat)
        written_panels = run_in_parallel(
            spark, *(partial(write_panel, *panel) for panel in panels.items())
        )
    files.write_text(f"{refresh_dir}/_SUCCESS", as_of.isoformat())
    return dict(zip(panels, written_panels))


def export_dashboard(
    snapshot: DatabaseSnapshot, as_of: datetime, output_dir: str, compat: bool = True
) -> dict[str, DataFrame]:
    """Write all panels for a snapshot at `as_of`, and return DataFrames that read the exported files.

    Six panels share one scan of the mentions; the top post requires a second scan.
    """
    aggregates = aggregate_mentions(
        snapshot.news,
        snapshot.social,
        [*all_time_metrics(), *trailing_metrics(as_of, compat)],
    )
    return _publish_panels(
        snapshot.catalog, aggregates, snapshot.social, as_of, output_dir, compat
    )


def _update_panel_aggregates(
    database: Database, news_loads: list[Load], social_loads: list[Load]
) -> DataFrame:
    """Update `panel_tallies` to cover exactly these loads and return it. Its load name is the high-water mark."""
    table = database.table("panel_tallies", _PANEL_AGGREGATES_SCHEMA).create()
    source_loads = (news_loads, social_loads)
    mark_match = _HIGH_WATER_MARK_PATTERN.fullmatch(
        "".join(load.name for load in table.loads())
    )
    high_water_marks = map(int, mark_match.groups()) if mark_match else (0, 0)
    pending_loads = [
        [load for load in loads if load.number > mark]
        for loads, mark in zip(source_loads, high_water_marks)
    ]
    existing_df = table.read()
    if not mark_match or any(
        load.kind == "full" for loads in pending_loads for load in loads
    ):
        pending_loads, existing_df = source_loads, table.scan([])
    news = database.news.scan(pending_loads[0])
    social = database.social.scan(pending_loads[1])
    aggregates = merge_aggregates(
        existing_df.filter("channel IS NOT NULL")
        .drop(*_POST_COLUMNS)
        .union(aggregate_mentions(news, social, all_time_metrics()))
    )
    posts = filter_posts(
        existing_df.select(*_POST_COLUMNS).union(social.select(*_POST_COLUMNS))
    )
    load_name = "through." + ".".join(
        str(loads[-1].number if loads else 0) for loads in source_loads
    )
    table.replace(
        union_all(
            aggregates,
            *(top_row(posts, "score", nulls_first) for nulls_first in (True, False)),
        ),
        load_name,
    )
    return table.read_load(load_name)


def refresh_dashboard(
    database: Database,
    output_dir: str,
    as_of: datetime | None = None,
    compat: bool = True,
) -> dict[str, DataFrame]:
    """Run an incremental `export_dashboard` against a live database. `as_of` defaults to now.

    Reads only the loads committed since the last refresh and the last week's daily partitions.
    """
    as_of, (catalog_loads, *mention_loads) = (
        as_of or utc_now(),
        database.current_loads(),
    )
    all_time_df = _update_panel_aggregates(database, *mention_loads)
    mention_dfs = (
        table.scan(loads)
        for table, loads in zip((database.news, database.social), mention_loads)
    )
    recent_dfs = (
        filter_since(df, "fetch_date", as_of, LONGEST_WINDOW) for df in mention_dfs
    )
    aggregates = union_all(
        all_time_df.filter("channel IS NOT NULL").drop(*_POST_COLUMNS),
        aggregate_mentions(*recent_dfs, trailing_metrics(as_of, compat)),
    )
    return _publish_panels(
        database.catalog.scan(catalog_loads),
        aggregates,
        all_time_df,
        as_of,
        output_dir,
        compat,
    )
