"""Ingestion data quality reports: request validation outcomes and duplicate messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    split,
    when,
)

from riskweir.functions.times import utc_date, utc_hour_start
from riskweir.operators.scoring import filter_scorable
from riskweir.operators.validation import SELF_DESTINATION, TRANSFER_NEEDS_DESTINATION
from riskweir.schemas import FIELDS


def daily_outcomes(validated: DataFrame) -> DataFrame:
    """Compute request count, user count and share per arrival date and error (or ``accepted``)."""
    outcome_names = split(
        when(col("accepted"), "accepted").otherwise(col("errors")), ","
    )
    outcomes = validated.select(
        utc_date("received_at").alias("arrival_date"),
        "raw.user_id",
        posexplode(outcome_names).alias("position", "outcome"),
    )
    counts = outcomes.groupBy("arrival_date", "outcome").agg(
        count("*").alias("n_requests"),
        count_distinct("user_id").alias("n_users"),
        # Each request has exactly one outcome at position 0, so these sum to the daily total.
        count_if(col("position") == 0).alias("first"),
    )
    daily_total = F.sum("first").over(Window.partitionBy("arrival_date"))
    return counts.withColumn("share", col("n_requests") / daily_total).drop("first")


def hourly_outcomes(validated: DataFrame) -> DataFrame:
    """Count queued and rejected requests per arrival hour. Supports streaming DataFrames."""
    violates_rule = col("errors").isin(TRANSFER_NEEDS_DESTINATION, SELF_DESTINATION)
    return validated.groupBy(utc_hour_start("received_at").alias("hour_start")).agg(
        count("*").alias("n_requests"),
        count_if("accepted").alias("queued"),
        count_if(~col("accepted")).alias("rejected"),
        count_if(violates_rule).alias("rule_rejected"),
    )


def find_duplicate_transactions(decoded: DataFrame) -> DataFrame:
    """Return scorable transactions found in multiple messages, regardless of JSON formatting."""
    message_counts = (
        filter_scorable(decoded)
        .groupBy(*FIELDS)
        .agg(
            count("*").alias("n_copies"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )
    return message_counts.filter("n_copies > 1")
