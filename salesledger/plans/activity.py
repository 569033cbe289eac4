"""What happened to orders and when: processing times, and the activity of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions import month_start


def _reached_by(share: float, days: str) -> Column:
    """The smallest number of days within which at least ``share`` of the rows got there.

    Spark counts rows per value, so a product with very many orders needs no more memory than one with few.
    """
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {days})").cast("int")


def order_processing_times(lifecycle: DataFrame) -> DataFrame:
    """Per product and creation month how far orders got and how many days they took.

    Medians and the 90 % value are days that occur, never values in between. They
    are NULL if no order was confirmed (or cancelled).
    """
    days = lifecycle.withColumns(
        {
            "to_confirm": F.when(F.col("is_confirmed"), F.datediff("confirmation_date", "creation_date")),
            "to_cancel": F.when(F.col("is_cancelled"), F.datediff("cancellation_date", "creation_date")),
        }
    )
    return days.groupBy("product_name", month_start("creation_date").alias("creation_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_forwarded").alias("forwarded"),
        F.count_if("is_confirmed").alias("confirmed"),
        F.count_if("is_cancelled").alias("cancelled"),
        F.count_if(~F.col("is_confirmed") & ~F.col("is_cancelled")).alias("open_orders"),
        _reached_by(0.5, "to_confirm").alias("median_days_to_confirm"),
        _reached_by(0.9, "to_confirm").alias("p90_days_to_confirm"),
        _reached_by(0.5, "to_cancel").alias("median_days_to_cancel"),
    )


def daily_activity(calendar: DataFrame, lifecycle: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each day of the calendar with its orders created, confirmed and cancelled and its ratings; 0 where there are none."""
    dates = {"orders_created": "creation_date", "orders_confirmed": "confirmation_date", "orders_cancelled": "cancellation_date"}
    facts = [F.struct(F.col(date).alias("day"), F.lit(name).alias("fact")) for name, date in dates.items()]
    happened = lifecycle.select(F.inline(F.array(*facts))).union(
        ratings.select("survey_calendar_date", F.lit("ratings_given"))
    )
    names = [*dates, "ratings_given"]
    counts = happened.groupBy("day").agg(*(F.count_if(F.col("fact") == name).alias(name) for name in names))
    return calendar.join(counts, F.col("calendar_date") == F.col("day"), "left").drop("day").fillna(0, names)
