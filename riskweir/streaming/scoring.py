"""Streaming jobs that score the transaction topic. Each loads the live model once, at startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskweir.functions.features import is_scorable
from riskweir.functions.metrics import label_counts
from riskweir.functions.times import utc_hour, utc_hour_start
from riskweir.models.store import load_live_forest
from riskweir.operators.messages import decode_messages
from riskweir.operators.scoring import score, with_model_score
from riskweir.operators.windows import streaming_user_windows
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import DOUBLE, FIELDS, LONG, TEXT, TIME, USER_WINDOW, layout
from riskweir.sources.commits import CommitTable
from riskweir.streaming.changed_windows import commit_changed_windows
from riskweir.streaming.runner import StreamRun
from riskweir.streaming.windows import window_table

MESSAGE_SCORE = layout(
    message_id=LONG, model_version=TEXT, ml_score=DOUBLE, label=DOUBLE
)
LABEL_HOUR = layout(
    hour_start=TIME,
    n_messages=LONG,
    dropped=LONG,
    approved_rows=LONG,
    flagged_rows=LONG,
    blocked_rows=LONG,
    mean_ml_score=DOUBLE,
)


def start_risk_scoring(
    messages: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Start the main job, which updates ``output/windows`` and appends to ``output/feedback``.

    Each message is parsed and scored once: the window query reads the scores from the feedback
    output. Messages are counted however late they arrive, so window state is never evicted.
    """
    spark = messages.sparkSession
    scored = score(decode_messages(messages), load_live_forest(spark, models), policy)
    feedback = _to_feedback_rows(scored, "map_score", "ml_score")
    feedback_query, stored_feedback = run.share(
        "feedback", feedback, f"{output}/feedback", "hour"
    )
    table = window_table(spark, f"{output}/windows")
    return [
        feedback_query,
        commit_changed_windows("windows", stored_feedback, table, run, policy),
    ]


def start_console(
    messages: DataFrame, models: str, run: StreamRun, policy: Policy = DEFAULT_POLICY
) -> list[StreamingQuery]:
    """Print the highest-risk user windows updated by each batch, for manual monitoring."""
    scored = score(
        decode_messages(messages),
        load_live_forest(messages.sparkSession, models),
        policy,
    )
    windows = streaming_user_windows(scored, policy).select(*USER_WINDOW.names)
    return [run.show("console", windows, desc("total_score"))]


def start_feedback(
    messages: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Run only the main job's feedback stage: append each scorable message with its pseudo-label."""
    model = load_live_forest(messages.sparkSession, models)
    feedback = _to_feedback_rows(score(decode_messages(messages), model, policy))
    return [run.append("feedback", feedback, output, "hour")]


def start_message_scores(
    messages: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Append the score, label and model version for each scorable message."""
    model = load_live_forest(messages.sparkSession, models)
    scores = score(decode_messages(messages), model, policy).withColumns(
        {"model_version": lit(model.version), "label": col("pseudo_label")}
    )
    return [run.append("scores", scores.select(*MESSAGE_SCORE.names), output)]


def label_hours(spark: SparkSession, path: str) -> CommitTable:
    """Return the table of hourly metrics maintained by ``start_label_monitor``."""
    return CommitTable(spark, path, LABEL_HOUR, keys=["hour_start"])


def start_label_monitor(
    messages: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Track total and dropped messages and the feedback label distribution per arrival hour."""
    spark = messages.sparkSession
    scored = with_model_score(
        decode_messages(messages), load_live_forest(spark, models), policy
    )
    masked_columns = {
        name: when(is_scorable(), col(name)) for name in ("pseudo_label", "ml_score")
    }
    hourly_metrics = (
        scored.withColumns(masked_columns)
        .groupBy(utc_hour_start("published_at").alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            count_if(~is_scorable()).alias("dropped"),
            *label_counts("pseudo_label"),
            avg("ml_score").alias("mean_ml_score"),
        )
    )
    return [run.commit("labels", hourly_metrics, label_hours(spark, output))]


def _to_feedback_rows(scored: DataFrame, *kept: str) -> DataFrame:
    label = col("pseudo_label").alias("label")
    hour = utc_hour("created_at").alias("hour")
    return scored.select(*FIELDS, label, *kept, hour)
