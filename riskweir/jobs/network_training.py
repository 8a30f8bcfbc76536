"""Train the neural network classifier on rule-labelled transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskweir.models.network import (
    STANDARD_NETWORK,
    Network,
    NetworkSettings,
    fit_network,
)
from riskweir.models.store import ModelStore
from riskweir.operators.decisions import decide
from riskweir.operators.model_reports import evaluate, per_class_report
from riskweir.operators.training_sets import THREE_WAY, with_noisy_labels, with_split
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.sources.storage import materialize


@dataclass(frozen=True)
class NetworkTrainingResult:
    """A published network and its dataset: transactions with recent counts, labels and splits."""

    model: Network
    rows: DataFrame

    def report(self, split: str = "test") -> DataFrame:
        """Return per-class precision, recall, F1 and support for the given split."""
        eval_df = self.rows.filter(self.rows["split"] == split)
        return per_class_report(evaluate(eval_df, {self.model.version: self.model}))


def train_network(
    transactions: DataFrame,
    models_path: str,
    report: str | None = None,
    settings: NetworkSettings = STANDARD_NETWORK,
    policy: Policy = DEFAULT_POLICY,
) -> NetworkTrainingResult:
    """Label and split the transactions, then fit and publish a network.

    If ``report`` is set, also write test-set metrics to that path.
    """
    labelled_df = with_noisy_labels(
        decide(transactions, policy=policy), seed=settings.seed
    )
    split_df = with_split(labelled_df, THREE_WAY, ["tx_id"], settings.seed)
    output_columns = [
        *transactions.columns,
        "recent_tx_count",
        "rule_label",
        "label",
        "split",
    ]
    df = materialize(split_df.select(*output_columns))
    result = NetworkTrainingResult(
        fit_network(df.filter("split = 'train'"), settings), df
    )
    ModelStore(transactions.sparkSession, models_path).publish(result.model)
    if report is not None:
        result.report().write.parquet(report)
    return result
