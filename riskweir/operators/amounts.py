"""Compare transaction amounts with the user's history and with recent inflows."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
    zeroifnull,
)

from riskweir.functions.rules import OUTGOING_TYPES
from riskweir.functions.text import normalize_currency
from riskweir.functions.times import MICROS_PER_SECOND, period_index
from riskweir.operators.graph import is_account
from riskweir.operators.scoring import filter_scorable
from riskweir.operators.skew import with_preceding_aggregates
from riskweir.policy import DEFAULT_POLICY, Policy


def amount_baselines(transactions: DataFrame) -> DataFrame:
    """Return each amount with statistics of strictly earlier amounts, per user and currency."""
    moments = {
        "count": F.count("*"),
        "mean": avg("amount"),
        "variance": var_pop("amount"),
        "least": F.min("amount"),
        "greatest": F.max("amount"),
    }
    df = _positive(transactions).filter("user_id IS NOT NULL")
    keys = ["user_id", "currency"]
    time = unix_micros("created_at")
    partials_df = with_preceding_aggregates(
        df, keys, time, ["tx_id"], moments, _pooled_moments
    )

    def get_partials(name: str) -> list[Column]:
        return [zeroifnull(f"{part}.{name}") for part in ("near", "far")]

    (n_near, n_far), (near_mean, far_mean), variances = map(
        get_partials, ("count", "mean", "variance")
    )
    n = n_near + n_far
    prior_max = greatest("near.greatest", "far.greatest")
    mean = try_divide(n_near * near_mean + n_far * far_mean, n)
    ss_between = when(
        (n_near > 0) & (n_far > 0), (near_mean - far_mean) ** 2 * n_near * (n_far / n)
    )
    sum_of_squares = (
        n_near * variances[0] + n_far * variances[1] + zeroifnull(ss_between)
    )
    has_variance = least("near.least", "far.least") < prior_max
    stddev = when(has_variance, sqrt(sum_of_squares / (n - 1))).when(n > 1, 0.0)
    return partials_df.select(
        "tx_id",
        *keys,
        "amount",
        n.alias("prior_count"),
        mean.alias("prior_mean"),
        stddev.alias("prior_stddev"),
        prior_max.alias("prior_max"),
        try_divide("amount", mean).alias("times_mean"),
    )


def find_pass_throughs(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return outflows with their account's same-currency transfer inflows in the trailing window.

    Time is bucketed into window-length periods, so the window spans the start of the outflow's
    period and the end of the previous one. The former is aggregated forwards and the latter
    backwards, which avoids joining outflows to inflows.
    """
    flows = _positive(transactions).filter(
        col("transaction_type").isin(*OUTGOING_TYPES)
        & is_account("user_id")
        & ~col("user_id").eqNullSafe(col("destination_id"))
    )
    is_inflow = col("is_inflow")
    is_backward = col("is_backward")
    has_receiver = (col("transaction_type") == "TRANSFER") & is_account(
        "destination_id"
    )
    period = period_index("created_at", policy.window_seconds)
    is_shifted = is_inflow & is_backward
    events = (
        flows.withColumn("is_inflow", explode(lit([False, True])))
        .filter(~is_inflow | has_receiver)
        .withColumn("is_backward", explode(lit([False, True])))
        .withColumn(
            "account", when(is_inflow, flows.destination_id).otherwise(flows.user_id)
        )
        .withColumn("period", period + is_shifted.cast("int"))
    )
    # The backward pass orders each inflow by its expiry: the first instant it no longer counts.
    offset = when(is_shifted, policy.window_seconds * MICROS_PER_SECOND + 1).otherwise(
        0
    )
    sort_key = (unix_micros("created_at") + offset) * when(is_backward, -1).otherwise(1)
    inflow_aggs = {
        "count": F.count(when(is_inflow, 1)),
        "total": F.sum(when(is_inflow, col("amount"))),
        "last": F.max(when(is_inflow, struct("created_at", "tx_id"))),
    }
    merge_fns = {"count": F.sum, "total": F.sum, "last": F.max}

    def merge_partials(pieces: WindowSpec) -> dict[str, Column]:
        return {
            name: merge_fn(name).over(pieces) for name, merge_fn in merge_fns.items()
        }

    keys = ["account", "currency", "period", "is_backward"]
    output_cols = ["tx_id", "user_id", "currency", "amount", "created_at"]
    return (
        with_preceding_aggregates(
            events, keys, sort_key, ["tx_id"], inflow_aggs, merge_partials
        )
        .filter(~is_inflow)
        .select(*output_cols, inline(array("near", "far")))
        .filter("count > 0")
        .groupBy(*output_cols)
        .agg(
            F.sum("count").alias("inflow_count"),
            F.sum("total").alias("inflow_sum"),
            (col("amount") / F.sum("total")).alias("passed_share"),
            F.max("last")["tx_id"].alias("last_inflow_id"),
        )
    )


def _positive(transactions: DataFrame) -> DataFrame:
    df = filter_scorable(transactions).filter("amount > 0")
    return df.withColumn("currency", normalize_currency(col("currency")))


def _pooled_moments(pieces: WindowSpec) -> dict[str, Column]:
    """Merge partial moments. Each contributes its sum of squares plus a mean-shift correction."""
    count, mean = col("count"), col("mean")
    total = F.sum(count).over(pieces)
    pooled_mean = F.sum(count * mean).over(pieces) / total
    correction = zeroifnull(
        (mean - pooled_mean) ** 2 * count * (total / (total + count))
    )
    return {
        "count": total,
        "mean": pooled_mean,
        "variance": F.sum(count * col("variance") + correction).over(pieces) / total,
        "least": F.min("least").over(pieces),
        "greatest": F.max("greatest").over(pieces),
    }
