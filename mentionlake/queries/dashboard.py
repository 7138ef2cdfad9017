"""Queries for the dashboard panels and the metrics history."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, NumericType

from mentionlake.jobs.export import export_dashboard, refresh_dashboard
from mentionlake.jobs.snapshots import append_metrics, backfill_metrics
from mentionlake.operators.unions import union_all
from mentionlake.plans import dashboard, metrics
from mentionlake.plans.metrics import MEASURES
from mentionlake.queries.defaults import AS_OF, FIRST_DAY, scratch_database
from mentionlake.scratch import scratch_path
from mentionlake.sources.landed import LandedTables
from mentionlake.streaming.ingest import store_mentions
from mentionlake.streaming.replay import Replay

_WINDOW_HOURS_EXPR = "int(time_window DIV INTERVAL 1 HOUR) AS window_hours"


def totals(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Count the news and social mentions fetched in the last 24 hours."""
    tables = LandedTables(spark, data_dir)
    return dashboard.totals(tables.news, tables.social, as_of)


def top_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring post of all time, with null scores ranked first."""
    return dashboard.top_post(LandedTables(spark, data_dir).social)


def top_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the three coins with the largest day-over-day increase in total social score."""
    tables = LandedTables(spark, data_dir)
    return dashboard.top_movers(tables.catalog, tables.social, as_of)


def news_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the three coins with the most news mentions in the last seven days."""
    tables = LandedTables(spark, data_dir)
    return dashboard.news_counts(tables.catalog, tables.news, as_of)


def media_sentiments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return polarity counts per channel for the three most discussed coins, with legacy overcounting."""
    return dashboard.media_sentiments(*LandedTables(spark, data_dir).state(), as_of)


def social_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return seven daily post counts for each of the first three coins."""
    tables = LandedTables(spark, data_dir)
    return dashboard.social_series(tables.catalog, tables.social, as_of)


def summary(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the coin overview: daily change, volumes with legacy overcounting, and sentiment flags."""
    return dashboard.summary(*LandedTables(spark, data_dir).state(), as_of)


def window_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute a 24-hour snapshot without storing it. Engagement is overcounted, as in the metrics history."""
    snapshot = metrics.window_metrics(*LandedTables(spark, data_dir).state(), as_of)
    return snapshot.select("crypto_id", *MEASURES)


def top_post_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring post of all time, with null scores ranked last."""
    return dashboard.top_post(LandedTables(spark, data_dir).social, compat=False)


def top_movers_corrected(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all coins by change in social score, including drops to zero and preserving signs."""
    tables = LandedTables(spark, data_dir)
    return dashboard.top_movers(
        tables.catalog, tables.social, as_of, k=None, compat=False
    )


def media_sentiments_corrected(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return corrected polarity counts over the last 24 hours for the three most mentioned coins."""
    return dashboard.media_sentiments(
        *LandedTables(spark, data_dir).state(), as_of, compat=False
    )


def summary_corrected(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the coin overview with corrected counts and non-overlapping daily windows."""
    return dashboard.summary(
        *LandedTables(spark, data_dir).state(), as_of, compat=False
    )


def window_metrics_corrected(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute corrected volume, sentiment and engagement over the last hour, day, week and 30 days."""
    tables = LandedTables(spark, data_dir).state()
    snapshot = metrics.window_metrics(
        *tables, as_of, hours=[1, 24, 168, 720], compat=False
    )
    return snapshot.selectExpr("crypto_id", _WINDOW_HOURS_EXPR, *MEASURES)


def metrics_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append two 24-hour snapshots, taken 12 hours apart, and return the metrics history."""
    history = scratch_database(spark).metrics
    tables = LandedTables(spark, data_dir).state()
    for end_time in (as_of - timedelta(hours=12), as_of):
        append_metrics(history, tables, end_time)
    return history.read().selectExpr(
        "id",
        "crypto_id",
        "calculation_time",
        _WINDOW_HOURS_EXPR,
        "start_time",
        "end_time",
        *MEASURES,
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill the metrics history with two snapshots per day, starting at the end of `first_day`."""
    history = scratch_database(spark).metrics
    tables = LandedTables(spark, data_dir).state()
    backfill_metrics(
        history, tables, datetime.combine(first_day + timedelta(days=1), time()), as_of
    )
    return history.read().select("crypto_id", "end_time", *MEASURES)


def _unpivot_panel(name: str, panel: DataFrame) -> DataFrame:
    """Unpivot a panel to one row per entry and numeric value. Array elements get a 1-based suffix."""
    if "position" not in panel.columns:
        row_number = F.row_number().over(Window.orderBy("crypto_id"))
        panel = panel.withColumn(
            "position", row_number if "crypto_id" in panel.columns else lit(1)
        )
    value_exprs = []
    for field in panel.drop("position").schema:
        if isinstance(field.dataType, NumericType):
            value_exprs.append(
                f"array(('{field.name}' AS name, double({field.name}) AS value))"
            )
        elif isinstance(field.dataType, ArrayType):
            element_expr = f"('{field.name}_' || (i + 1) AS name, double(x) AS value)"
            value_exprs.append(f"transform({field.name}, (x, i) -> {element_expr})")
    return panel.selectExpr(
        f"'{name}' AS panel",
        "position",
        f"inline(concat({', '.join(value_exprs)})) AS (field_name, field_value)",
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the seven panels to JSON and read their numeric values back in long format."""
    tables = LandedTables(spark, data_dir).state()
    panels = export_dashboard(tables, as_of, scratch_path(spark, "dashboard"))
    return union_all(*(_unpivot_panel(name, panel) for name, panel in panels.items()))


def live_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream in mentions and return panel metrics from three refreshes: a day before `as_of`, at `as_of`, and now."""
    tables = LandedTables(spark, data_dir)
    refresh_times = (as_of - timedelta(days=1), as_of)
    database = scratch_database(spark, tables.catalog)
    output_path = scratch_path(spark, "dashboard")
    source_dfs = [
        df.drop("headline", "title", "content") for df in (tables.news, tables.social)
    ]
    replay = Replay(
        source_dfs,
        "fetch_date",
        cuts=[ts + timedelta(microseconds=1) for ts in refresh_times],
    )
    job = store_mentions(*replay.streams, database, scratch_path(spark, "checkpoint"))
    panel_dfs = []
    for refresh_no, refresh_time in enumerate((*refresh_times, None), 1):
        replay.run(job, slices=1)
        for name, panel in refresh_dashboard(
            database, output_path, refresh_time
        ).items():
            panel_dfs.append(
                _unpivot_panel(name, panel).selectExpr(
                    f"{refresh_no} AS refresh_no", "*"
                )
            )
    return union_all(*panel_dfs)
