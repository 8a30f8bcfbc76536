"""Transaction features used by the rules and models."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from riskweir.functions.times import utc_hour
from riskweir.schemas import TRANSACTION_TYPES


def has_amount() -> Column:
    """Check whether the amount is finite; never null. Spark sorts NaN above infinity."""
    amount = col("amount")
    return amount.isNotNull() & (amount > -math.inf) & (amount < math.inf)


def is_scorable() -> Column:
    """Check whether a transaction has the amount and timestamp required for scoring; never null."""
    return has_amount() & col("created_at").isNotNull()


def is_external() -> Column:
    """Check whether the destination differs from the user's account; null if either ID is null."""
    return col("destination_id") != col("user_id")


def dest_external() -> Column:
    """Return 1.0 if both account IDs are non-null and differ, otherwise 0.0."""
    return when(is_external(), 1.0).otherwise(0.0)


def type_code(types: tuple[str, ...] = TRANSACTION_TYPES) -> Column:
    """Encode the type as its index in ``types``, or ``len(types)`` for null or no exact match."""
    tx_type = col("transaction_type")
    code = when(lit(False), 0)
    for index, name in enumerate(types):
        code = code.when(tx_type == name, index)
    return code.otherwise(len(types))


def derived_features() -> dict[str, Column]:
    """Return the derived features that all models use for both training and scoring."""
    return {"dest_external": dest_external(), "hour": utc_hour("created_at")}


def forest_inputs(type_index: Column) -> dict[str, Column]:
    """Return the random forest's four input features, in order."""
    base_features = {"amount": col("amount"), "tx_type_idx": type_index.cast("double")}
    return base_features | derived_features()


def amount_bin(edges: list[float]) -> Column:
    """Find the bin index by binary search: the number of ascending ``edges`` below the amount."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"amount <= double('{float(edges[mid])!r}')"
        return f"if({condition}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return expr(build_search_expr(0, len(edges)))
