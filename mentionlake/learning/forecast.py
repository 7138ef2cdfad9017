"""Forecast daily mention counts."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, expr, median, try_divide, weekday

from mentionlake.functions.times import date_range
from mentionlake.operators.channels import count_daily, fill_missing_days
from mentionlake.operators.filters import before
from mentionlake.scratch import materialize_and_measure


def forecast_mentions(
    catalog: DataFrame,
    mentions: DataFrame,
    start_date: date,
    days: int = 7,
    half_life_days: float = 21,
) -> DataFrame:
    """Forecast each coin's daily count of fetched mentions for `days` days from `start_date`.

    Uses all earlier rows. The expected count is the coin's level times a day-of-week factor shared
    by all coins. The level is an exponentially weighted mean, with outliers capped at three Poisson
    standard deviations above the coin's median. The forecast is the Poisson median for that
    expected count, which minimizes the absolute error.
    """
    cutoff = datetime.combine(start_date, time())
    past_mentions = before(mentions, "fetch_date", cutoff)
    daily_counts, history_start = materialize_and_measure(
        count_daily(past_mentions, "fetch_date"), F.min("day")
    )
    history_end = start_date - timedelta(days=1)
    coins = catalog.select("crypto_id")
    history = fill_missing_days(
        coins, daily_counts, date_range(history_start or history_end, history_end)
    )
    history = history.withColumn("weekday", weekday("day"))

    weekday_means = history.groupBy("weekday").agg(avg("mentions").alias("usual"))
    factor = try_divide("usual", avg("usual").over(Window.partitionBy()))
    seasonal_factors = weekday_means.select("weekday", factor.alias("factor"))

    deseasonalized_df = history.join(
        seasonal_factors.filter("factor > 0"), "weekday"
    ).selectExpr(
        "crypto_id",
        "mentions / factor AS adjusted",
        f"pow(0.5, datediff(DATE '{start_date}', day) / {half_life_days}D) AS weight",
    )
    capped_expr = "least(adjusted, typical + 3 * sqrt(typical + 1))"
    levels = (
        deseasonalized_df.withColumn(
            "typical", median("adjusted").over(Window.partitionBy("crypto_id"))
        )
        .groupBy("crypto_id")
        .agg(expr(f"sum({capped_expr} * weight) / sum(weight) AS level"))
    )
    horizon = date_range(start_date, start_date + timedelta(days=days - 1))
    return (
        coins.join(levels, "crypto_id", "left")
        .withColumn("forecast_day", explode(horizon))
        .join(seasonal_factors, expr("weekday(forecast_day) = weekday"), "left")
        .selectExpr(
            "crypto_id",
            "forecast_day",
            "double(floor(coalesce(level, 0) * coalesce(factor, 1) + 1 / 3)) AS predicted",
        )
    )
