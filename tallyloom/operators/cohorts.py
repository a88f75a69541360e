"""Player retention by cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from tallyloom.functions.numbers import integer_divide
from tallyloom.functions.times import window_start
from tallyloom.operators.scores import filter_not_null
from tallyloom.storage import materialize_lookup_table, materialize


def retention(events: DataFrame, period_seconds: int) -> DataFrame:
    """Compute active users and retention rate per `cohort_start` and `periods_later`.

    A user's cohort is the period of their first event. Events are first deduplicated to one row
    per user and period, so high-volume users add no extra cost downstream.
    """
    period = window_start("event_time", period_seconds).alias("period")
    visits = (
        filter_not_null(events, "user_name", "event_time")
        .select("user_name", period)
        .distinct()
    )
    visits = materialize(visits, "visits")
    first_visits = visits.groupBy("user_name").agg(
        F.min("period").alias("cohort_start")
    )
    cohorts = materialize_lookup_table(first_visits, "cohorts")
    cohort_sizes = cohorts.groupBy("cohort_start").agg(count("*").alias("cohort_users"))
    elapsed = unix_seconds("period") - unix_seconds("cohort_start")
    return (
        visits.join(cohorts, "user_name")
        .groupBy(
            "cohort_start",
            integer_divide(elapsed, period_seconds).alias("periods_later"),
        )
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_start")
        .select("cohort_start", "periods_later", "cohort_users", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
