"""How many units of each category will sell in the coming weeks.

A category keeps its share of the past year's sales, and all sales together stay at
the level of the last weeks.  The forecast is the median of a Poisson count
with that mean, which is off by fewer units than the mean itself where sales are few.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date

#: Weeks that tell a category's share and the level of all sales.
SHARE_WEEKS, LEVEL_WEEKS = 52, 8


def weekly_units(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``product_category_name``, ``week_start`` (a Monday, UTC) and ``units``: item rows by when their order was first placed.

    Items without a time or category are left out.
    """
    day = utc_date("purchased_at")
    placed = (orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchased_at"))
              .select("order_id", F.date_sub(day, F.weekday(day)).alias("week_start")).where("week_start is not null"))
    named = (products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
             .where("product_category_name is not null"))
    # Lines are added up before each join, so that a hot order or product arrives as few rows.
    lines = items.groupBy("order_id", "product_id").agg(F.count("*").alias("units"))
    sold = lines.join(placed, "order_id").groupBy("product_id", "week_start").agg(F.sum("units").alias("units"))
    return sold.join(named, "product_id").groupBy("product_category_name", "week_start").agg(F.sum("units").alias("units"))


def forecast_units(units: DataFrame, first_week: date, weeks: int = 8) -> DataFrame:
    """``expected_units`` of every category sold before ``first_week``, a Monday, for each of so many weeks from then on."""
    if first_week.weekday():
        raise ValueError("weeks start on Mondays")

    def since(weeks_back: int):
        return F.sum(F.when(F.col("week_start") >= F.lit(first_week - timedelta(weeks=weeks_back)), F.col("units")).otherwise(0))

    past = units.where(F.col("week_start") < F.lit(first_week))
    level, year = past.agg(since(LEVEL_WEEKS) / LEVEL_WEEKS, since(SHARE_WEEKS)).first()
    mean = F.col("sold") * (level or 0) / (year or 1)
    median = F.when(mean > 0, F.greatest(F.floor(mean + 1 / 3 - 0.02 / mean), F.lit(0))).otherwise(0)
    mondays = F.explode(F.array(*[F.lit(first_week + timedelta(weeks=k)) for k in range(weeks)]))
    return (past.groupBy("product_category_name").agg(since(SHARE_WEEKS).alias("sold"))
            .select("product_category_name", mondays.alias("week_start"), median.cast("double").alias("expected_units")))
