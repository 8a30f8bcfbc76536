"""Row-level transaction scoring. Requires no shuffle and supports streaming DataFrames."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweir.functions import rules
from riskweir.functions.features import is_scorable
from riskweir.policy import DEFAULT_POLICY, Policy


class Model(Protocol):
    """A fitted transaction classifier."""

    version: str

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``p_approved``, ``p_flagged`` and ``p_blocked`` to scorable rows."""


def filter_scorable(transactions: DataFrame) -> DataFrame:
    """Return transactions with a finite amount and a non-null timestamp."""
    return transactions.filter(is_scorable())


def with_rule_points(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a points column for each rule, and their sum as ``map_score``."""
    points = rules.rule_points(policy)
    return df.withColumns(points).withColumn("map_score", sum(map(col, points)))


def with_model_score(
    df: DataFrame, model: Model, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the class probabilities, ``prediction``, ``ml_score`` and ``pseudo_label``."""
    score = rules.model_score(policy)
    return model.with_probabilities(df).withColumns(
        {
            "prediction": rules.predicted_class(),
            "ml_score": score,
            "pseudo_label": rules.pseudo_label(score, policy),
        }
    )


def with_model_outputs(
    df: DataFrame,
    models: Mapping[str, Model],
    output_col: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add each model's ``output_col`` from ``with_model_score``, named by its key, in one scan."""
    for name, model in models.items():
        scored = with_model_score(df, model, policy)
        df = scored.select(*df.columns, col(output_col).alias(name))
    return df


def score(
    transactions: DataFrame, model: Model, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the scorable transactions with their rule points and model score."""
    return with_model_score(
        with_rule_points(filter_scorable(transactions), policy), model, policy
    )
