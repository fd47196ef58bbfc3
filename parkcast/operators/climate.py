"""Climate statistics per park and month, computed from the output of `weather.weather_days`.

Window partitions stay small because each holds only one park's days for one calendar month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    get,
    lit,
    month,
    row_number,
    stddev_samp,
    try_divide,
)

from parkcast.functions.wind import COMPASS_8, sector
from parkcast.operators.baselines import PARK_MONTH_KEYS
from parkcast.operators.weather import PARK_DAY_KEY


def detect_anomalies(
    daily_weather: DataFrame, min_days: int = 10, z_threshold: float = 2.0
) -> DataFrame:
    """Return daily temperatures and wind speeds whose absolute z-score exceeds `z_threshold`.

    Z-scores are computed per park and calendar month, and require at least `min_days` values.
    """
    month_window = Window.partitionBy("site_id", month("date"), "measure")
    mean = avg("value").over(month_window)
    z_score = try_divide(col("value") - mean, stddev_samp("value").over(month_window))
    return (
        daily_weather.unpivot(PARK_DAY_KEY, ["temp_f", "wind_mph"], "measure", "value")
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "month_mean": mean,
                "z_score": z_score,
                "days": count("*").over(month_window),
            }
        )
        .filter((col("days") >= min_days) & (F.abs("z_score") > z_threshold))
        .drop("days")
    )


def wind_rose(daily_weather: DataFrame) -> DataFrame:
    """Compute wind frequency and mean speed per park, month and compass sector."""
    month_window = Window.partitionBy(PARK_MONTH_KEYS)
    return (
        daily_weather.filter("bearing IS NOT NULL")
        .withColumns(
            {"month_number": month("date"), "index": sector(col("bearing"), 8)}
        )
        .groupBy(*PARK_MONTH_KEYS, "index")
        .agg(count("*").alias("days"), avg("wind_mph").alias("mean_wind_mph"))
        .select(
            *PARK_MONTH_KEYS,
            get(lit(COMPASS_8), "index").alias("sector"),
            "days",
            (col("days") / F.sum("days").over(month_window)).alias("share"),
            "mean_wind_mph",
            (row_number().over(month_window.orderBy(desc("days"), "index")) == 1).alias(
                "prevailing"
            ),
        )
    )
