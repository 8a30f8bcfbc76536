"""Synthetic labelled data for training the initial model, before any feedback exists."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    lpad,
    timestamp_seconds,
    when,
)

from riskweir.functions.draws import SEED, KeyedRandom
from riskweir.functions.times import DAY_SECONDS, HOUR_SECONDS
from riskweir.operators.projection import with_expensive_columns
from riskweir.schemas import TRANSACTION_TYPES


@dataclass(frozen=True)
class ClassProfile:
    """Sampling parameters for one class. Amounts are ``typical_amounts`` or clipped lognormal."""

    lognormal: tuple[float, float]
    amount_range: tuple[float, float]
    type_shares: tuple[float, ...]
    hours: tuple[int, ...]
    typical_amounts: tuple[float, ...] = ()
    typical_share: float = 0.0
    own_account_share: float = 0.0


# Class profiles indexed by label. Type shares are in TRANSACTION_TYPES order; hours are UTC.
PROFILES = (
    ClassProfile(
        lognormal=(6.0, 1.2),
        amount_range=(1, 4_999),
        type_shares=(0.25, 0.45, 0.20, 0.10),
        hours=tuple(range(8, 22)),
        own_account_share=0.6,
    ),
    ClassProfile(
        lognormal=(7.5, 1.0),
        amount_range=(1_000, 9_999),
        type_shares=(0.50, 0.20, 0.25, 0.05),
        hours=(22, 23, 0, 1, 2, 3, 4, 5),
        typical_amounts=(999, 1_999, 2_999, 4_999, 9_999, 14_999, 19_999, 49_999),
        typical_share=0.5,
    ),
    ClassProfile(
        lognormal=(10.5, 0.8),
        amount_range=(10_000, 200_000),
        type_shares=(0.60, 0.05, 0.35, 0.0),
        hours=(0, 1, 2, 3, 4),
        typical_amounts=(10_000, 20_000, 30_000, 50_000, 75_000, 100_000),
        typical_share=0.6,
    ),
)

# Dataset-wide settings: class proportions in tenths, account counts, currencies and date range.
APPROVED_TENTHS, FLAGGED_TENTHS = 7, 2
USERS, DESTINATIONS = 500, 300
STARTER_CURRENCIES = ("USD", "EUR", "COP", "MXN", "BRL")
FIRST_DAY = datetime(2024, 1, 1, tzinfo=UTC)
DAYS = 365

STARTER_ROWS = 10_000
ROWS_PER_TASK = 4_000_000


def generate_starter_rows(
    spark: SparkSession, num_rows: int = STARTER_ROWS, seed: int = SEED
) -> DataFrame:
    """Generate ``num_rows`` labelled rows, deterministic for a given seed on any cluster."""
    num_approved = num_rows * APPROVED_TENTHS // 10
    num_flagged = num_rows * FLAGGED_TENTHS // 10
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    row_id = col("id")
    rng = KeyedRandom(["id"], seed)

    def by_class(values: list) -> Column:
        approved, flagged, blocked = values
        expr = when(row_id < num_approved, approved).when(
            row_id < num_approved + num_flagged, flagged
        )
        return expr.otherwise(blocked)

    def sample_account_id(prefix: str, num_accounts: int) -> Column:
        return concat(lit(prefix), lpad(rng.integer(prefix, 1, num_accounts), 5, "0"))

    is_own_account = rng.uniform("own account") < by_class(
        [p.own_account_share for p in PROFILES]
    )
    own_account = when(is_own_account, col("user_id"))
    types = [
        rng.weighted("type", dict(zip(TRANSACTION_TYPES, p.type_shares)))
        for p in PROFILES
    ]
    offset_seconds = (
        rng.integer("day", 0, DAYS - 1).cast("long") * DAY_SECONDS
        + by_class([rng.one_of("hour", profile.hours) for profile in PROFILES])
        * HOUR_SECONDS
        + rng.integer("second", 0, HOUR_SECONDS - 1)
    )
    octets = [rng.integer(f"octet {i}", 1, 254) for i in range(4)]
    columns = {
        "user_id": sample_account_id("user_", USERS),
        "amount": F.round(
            by_class([_sample_amount(profile, rng) for profile in PROFILES]), 2
        ),
        "transaction_type": by_class(types),
        "currency": rng.one_of("currency", STARTER_CURRENCIES),
        "destination_id": own_account.otherwise(
            sample_account_id("dest_", DESTINATIONS)
        ),
        "ip_address": concat_ws(".", *octets),
        "created_at": timestamp_seconds(offset_seconds + int(FIRST_DAY.timestamp())),
        "label": by_class([0.0, 1.0, 2.0]),
    }
    df = spark.range(0, num_rows, numPartitions=num_partitions)
    # A single projection for all columns would generate a method too large for the JVM to compile.
    for name, column in columns.items():
        df = with_expensive_columns(df, {name: column})
    return df.drop("id")


def _sample_amount(profile: ClassProfile, rng: KeyedRandom) -> Column:
    low, high = map(lit, profile.amount_range)
    clipped = greatest(low, least(rng.lognormal("amount", *profile.lognormal), high))
    if not profile.typical_amounts:
        return clipped
    is_typical = rng.uniform("is typical") < profile.typical_share
    return when(is_typical, rng.one_of("typical", profile.typical_amounts)).otherwise(
        clipped
    )
