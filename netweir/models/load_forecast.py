"""Next-day forecast of records per exporter and hour, for planning partitions and batch limits.

A single exporter's counts are too noisy to estimate hourly seasonality, so it is pooled across all
exporters. The pooled forecast is the exporter's mean level times that seasonality. The exporter's
own hourly means are weighted in only to the extent that they deviate from it by more than noise.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    datediff,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from netweir.functions.columns import with_non_null_column
from netweir.functions.numbers import total
from netweir.functions.times import HOUR, parse_time, add_micros
from netweir.plans.stored import ScratchScope
from netweir.sources.datasets import load
from netweir.workspace import Workspace

HISTORY_DAYS = 6

_FORECAST_COLUMNS = ("predicted_records", "previous_day_records", "mean_records")


def count_hourly_records(
    flows: DataFrame, day: date, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Count records per exporter, `hour` and `days_back`, which ranges from 0 (`day` itself) to `history_days`."""
    start_date = day - timedelta(days=history_days)
    end_date = day + timedelta(days=1)
    # Valid timestamp strings sort chronologically, so filter on the raw string to allow Parquet predicate pushdown.
    flows_in_range = flows.filter(
        col("peer_ip_src").isNotNull()
        & col("timestamp_end").between(str(start_date), str(end_date))
    )
    parsed_flows = with_non_null_column(
        flows_in_range, "ended_at", parse_time("timestamp_end")
    )
    days_back = datediff(lit(day), col("ended_at").cast("date"))
    return parsed_flows.groupBy(
        "peer_ip_src", F.hour("ended_at").alias("hour"), days_back.alias("days_back")
    ).count()


def forecast_day(
    counts: DataFrame, day: date, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Return actuals, the forecast and two naive baselines for all 24 hours of `day`, per exporter with history."""
    historical_count = when(col("days_back") > 0, col("count"))
    exporters = counts.filter("days_back > 0").select("peer_ip_src").distinct()
    hour_grid = exporters.withColumn("hour", explode(expr("sequence(0, 23)")))
    hourly_stats = (
        counts.unionByName(hour_grid, allowMissingColumns=True)
        .groupBy("peer_ip_src", "hour")
        .agg(
            total(when(col("days_back") == 0, col("count"))).alias("actual_records"),
            total(when(col("days_back") == 1, col("count"))).alias(
                "previous_day_records"
            ),
            (total(historical_count) / history_days).alias("own_mean"),
            (total(F.pow(historical_count, 2)) / history_days).alias("mean_square"),
            bool_or(col("days_back").isNull()).alias("has_history"),
        )
        .filter("has_history")
    )

    exporter_window = Window.partitionBy("peer_ip_src").orderBy("hour")
    day_window = exporter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deviation = col("own_mean") - col("shared")
    noise_variance = (col("mean_square") - F.pow("own_mean", 2)) / max(
        history_days - 1, 1
    )
    noise_ratio = try_divide(
        F.sum(noise_variance).over(day_window),
        F.sum(deviation * deviation).over(day_window),
    )
    exporter_weight = least(greatest(1 - noise_ratio, lit(0.0)), lit(1.0))
    return (
        hourly_stats.withColumn("mean_records", avg("own_mean").over(day_window))
        .withColumn(
            "shared",
            col("mean_records") * get(lit(_compute_hourly_seasonality(counts)), "hour"),
        )
        .withColumn(
            "predicted_records",
            greatest(col("shared") + exporter_weight * deviation, lit(0.0)),
        )
        .withColumn(
            "hour_start",
            add_micros(lit(day).cast("timestamp_ntz"), col("hour") * lit(HOUR)),
        )
        .select("peer_ip_src", "hour_start", "actual_records", *_FORECAST_COLUMNS)
    )


def _compute_hourly_seasonality(counts: DataFrame) -> list[float]:
    """Return each hour's load relative to the hourly mean, lightly smoothed over adjacent hours."""
    totals = dict(counts.filter("days_back > 0").groupBy("hour").sum("count").collect())
    hourly_counts = [totals.get(hour, 0) for hour in range(24)]
    smoothed = [
        hourly_counts[hour - 1]
        + 4 * hourly_counts[hour]
        + hourly_counts[(hour + 1) % 24]
        for hour in range(24)
    ]
    return [24 * value / max(sum(smoothed), 1) for value in smoothed]


def sum_squared_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and each baseline."""
    errors = [
        total(F.pow(col(name) - col("actual_records"), 2)).alias(name)
        for name in _FORECAST_COLUMNS
    ]
    return forecast.agg(*errors).first().asDict()


def exporter_load_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 9)
) -> DataFrame:
    """Forecast `day` from the previous six days, and report the forecast and baseline errors."""
    workspace = Workspace(spark, "exporter_load_forecast")
    table = workspace.table("forecast")
    with ScratchScope() as scratch:
        table.append(
            forecast_day(
                scratch.store(
                    count_hourly_records(load(spark, data_dir, "flow_records"), day)
                ),
                day,
            )
        )
    forecast = table.read(spark)
    workspace.report_figures("squared_errors", sum_squared_errors(forecast))
    return forecast.select(
        "peer_ip_src", "hour_start", "actual_records", "predicted_records"
    )
