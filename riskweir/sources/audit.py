"""Audit table that records every transaction decision with its scores, status and reasons."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskweir.functions.times import period_index, period_start, utc_date
from riskweir.operators.activity import filter_nearby_periods
from riskweir.operators.skew import with_row_number
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import DATE, FIELD_TYPES, LONG, TEXT, TIME, DECISION_TYPES, layout
from riskweir.sources.commits import CommitTable

AUDIT = layout(
    tx_id=LONG,
    **FIELD_TYPES,
    received_at=TIME,
    **DECISION_TYPES,
    model_version=TEXT,
    first_recent_tx_count=LONG,
    first_status=TEXT,
    tx_date=DATE,
)

# Above this many dates, the IN filter costs more than partition pruning saves.
MAX_LISTED_DATES = 1_000
# Most rows in a batch share one date, so salt it into this many buckets. Spark splits large ones.
PARTS_PER_DATE = 4


@dataclass(frozen=True)
class AuditTable(CommitTable):
    """Audit table partitioned by date and sorted by user, with Bloom filters on IDs for fast lookups.

    A transaction's timestamp and user are immutable. They are included in the key so that filters
    on them are pushed down to the scan.
    """

    schema: StructType = field(default_factory=lambda: AUDIT)
    keys: Sequence[str] = ("tx_id", "tx_date", "user_id", "created_at")
    partition_by: Sequence[str] = ("tx_date",)

    def lookup(self, tx_ids: Iterable[int]) -> DataFrame:
        """Return the stored rows for the given transaction IDs, ignoring unknown IDs."""
        return self.read().filter(col("tx_id").isin(list(tx_ids)))

    def history(self, user_id: str) -> DataFrame:
        """Return a user's transactions, newest first."""
        df = self.read().filter(col("user_id") == user_id)
        return df.orderBy(desc("created_at"), desc("tx_id"))

    def histories(self) -> DataFrame:
        """Return transactions with a non-null user, ranked newest first per user in ``history_no``."""
        descending_sort_keys = [
            bitwise_not(unix_micros("created_at")),
            bitwise_not("tx_id"),
        ]
        df = self.read().filter("user_id IS NOT NULL")
        return with_row_number(df, "history_no", ["user_id"], descending_sort_keys)

    def near(
        self, df: DataFrame, shifts: Sequence[int], policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return the same users' stored rows in window-length periods offset by ``shifts`` from ``df``."""
        period = period_index("created_at", policy.window_seconds)
        stored_df = filter_nearby_periods(
            self._dates_near(df, shifts, policy), df, period, shifts
        )
        return self._newest(stored_df, self.current())

    def ids_near(
        self, df: DataFrame, shifts: Sequence[int], policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return every ``tx_id`` in the date partitions that ``near`` scans, without deduplicating."""
        return self._dates_near(df, shifts, policy).select("tx_id")

    def _dates_near(
        self, df: DataFrame, shifts: Sequence[int], policy: Policy
    ) -> DataFrame:
        period_seconds = policy.window_seconds
        periods_df = df.select(
            period_index("created_at", period_seconds).alias("period")
        ).distinct()
        offsets = min(shifts), max(shifts) + 1
        date_bounds = [
            utc_date(period_start(col("period") + offset, period_seconds))
            for offset in offsets
        ]
        dates_df = periods_df.select(
            explode(sequence(*date_bounds)).alias("date")
        ).distinct()
        epoch_days = [
            day
            for (day,) in dates_df.select(unix_date("date")).take(MAX_LISTED_DATES + 1)
        ]
        stored_df = self._scan(self.current())
        if len(epoch_days) <= MAX_LISTED_DATES:
            stored_df = stored_df.filter(unix_date("tx_date").isin(epoch_days))
        return stored_df

    def _write(self, df: DataFrame, path: str) -> None:
        (
            df.withColumn("part", pmod(xxhash64("tx_id"), lit(PARTS_PER_DATE)))
            .hint("rebalance", "tx_date", "part")
            .drop("part")
            .sortWithinPartitions("tx_date", "user_id", "created_at")
            .write.option("parquet.bloom.filter.enabled#tx_id", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .parquet(path, partitionBy="tx_date")
        )


def to_audit_rows(decisions_df: DataFrame) -> DataFrame:
    """Convert decisions to the audit schema, preserving the initial count and status of revised ones."""
    columns = {"tx_date": utc_date("created_at")}
    for name in ("recent_tx_count", "status"):
        initial_col = f"first_{name}"
        columns[initial_col] = (
            coalesce(initial_col, name)
            if initial_col in decisions_df.columns
            else col(name)
        )
    return decisions_df.withColumns(columns).select(*AUDIT.names)
