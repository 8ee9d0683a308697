"""Daily sales of each weather location, forecast one week ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.plans.sold_once import _whole_log
from brewline.session import new_folder

AHEAD = 7
REPORTED_DAYS = 84


def forecast_sales(days: DataFrame) -> DataFrame:
    """Forecasts for the last 84 days of ``days`` (location, sale_date, sales; days without sales may be missing).

    Four simple models compete: last week's value, the mean of the last four such
    weekdays, and the means of four and twelve weeks.  Each location's forecast comes
    from the model that had the smallest mean squared error until then.  Models and
    errors know only days at least a week before the forecast one.  Without any such day
    the forecast is 0.
    """
    last = days.agg(F.max("sale_date").alias("last"))
    first = days.groupBy("location").agg(F.min("sale_date").alias("first"))
    start = F.least("first", F.date_sub("last", REPORTED_DAYS + AHEAD - 1))
    calendar = first.crossJoin(F.broadcast(last)).select(
        "location", "first", "last", F.explode(F.sequence(start, "last")).alias("sale_date")
    )
    sold = calendar.join(days, ["location", "sale_date"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
    # Days before a location's first sale say nothing about its level.
    sold = sold.withColumn("seen", F.when(F.col("sale_date") >= F.col("first"), F.col("sales")))
    by_day = Window.partitionBy("location").orderBy("sale_date")
    same_weekday = F.filter(F.array(*[F.lag("seen", AHEAD * k).over(by_day) for k in range(1, 5)]), lambda n: n.isNotNull())
    weekday_mean = F.aggregate(same_weekday, F.lit(0.0), lambda a, n: a + n) / F.nullif(F.size(same_weekday), F.lit(0))
    models = {
        "last_week": F.lag("seen", AHEAD).over(by_day).cast("double"),
        "weekday": weekday_mean,
        "four_weeks": F.avg("seen").over(by_day.rowsBetween(-AHEAD - 27, -AHEAD)),
        "twelve_weeks": F.avg("seen").over(by_day.rowsBetween(-AHEAD - 83, -AHEAD)),
    }
    tried = sold.withColumn("last_week_sales", F.coalesce(F.lag("sales", AHEAD).over(by_day), F.lit(0))).withColumns(models)
    until_known = by_day.rowsBetween(Window.unboundedPreceding, -AHEAD)
    scored = tried.select(
        "*", *[F.avg(F.pow(F.col(m) - F.col("sales"), F.lit(2))).over(until_known).alias(f"{m}_error") for m in models]
    )
    ranked = F.array(
        *[F.struct(F.coalesce(f"{m}_error", F.lit(float("inf"))).alias("error"), F.lit(-k).alias("k"), F.col(m).alias("value")) for k, m in enumerate(models)]
    )
    return scored.where(F.col("sale_date") > F.date_sub("last", REPORTED_DAYS)).select(
        "location", "sale_date", "sales", "last_week_sales",
        F.coalesce(F.array_min(ranked)["value"], F.lit(0.0)).alias("forecast"),
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's sales of the last 84 days beside last week's and the forecast made a week before."""
    path = new_folder(spark, "daily-sales")
    _whole_log(spark, data_dir, ("location", "sale_date")).groupBy("location", "sale_date").agg(
        F.count("*").alias("sales")
    ).write.parquet(path)
    return forecast_sales(spark.read.parquet(path))
