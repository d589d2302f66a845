"""Model evaluation: exact ROC AUC and walk-forward backtests with daily retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import MACHINE_KEY
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.ordered import with_running_sum
from shiftloom.storage.intermediate import materialize

# Maps each breakdown predictor to the grouping keys used to compute its score.
PREDICTORS = {"type": ["type"], "machine": MACHINE_KEY}


def roc_auc(scored: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Return one row per predictor with its ``scored_runs``, ``breakdowns`` and ``auc``.

    Each row of ``scored`` holds the counts of ``runs`` and ``breakdowns`` for a ``predictor`` and
    ``score``. Concordant pairs are counted exactly using a running sum over the distinct scores,
    with ties counting as half. The AUC is null unless both classes are present.
    """
    per_score = scored.groupBy("predictor", "score").agg(
        F.expr("sum(breakdowns) AS hits"), F.expr("sum(runs - breakdowns) AS others")
    )
    ranked = with_running_sum(
        materialize(per_score), ["predictor"], ["score"], up_to="others"
    )
    predictor_names = F.explode(F.array(*map(F.lit, predictors))).alias("predictor")
    concordant_pairs = "sum(double(hits) * (up_to - others / 2))"
    return (
        union_by_name([ranked, scored.sparkSession.range(1).select(predictor_names)])
        .groupBy("predictor")
        .agg(
            F.expr("coalesce(sum(hits + others), 0) AS scored_runs"),
            F.expr("coalesce(sum(hits), 0) AS breakdowns"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(hits)) * sum(others)) AS auc"
            ),
        )
    )


def backtest_breakdown_auc(runs: DataFrame) -> DataFrame:
    """Compare the AUC of machine type and per-machine history as breakdown predictors.

    A run's score is the breakdown rate of its type or machine over all prior days.
    """
    daily_counts = materialize(
        runs.groupBy(*MACHINE_KEY, "type", F.expr("date(ended_at) AS event_date")).agg(
            F.expr("count(*) AS runs"), F.expr("sum(ended_in_breakdown) AS breakdowns")
        )
    )

    def score_runs(predictor: str, keys: Sequence[str]) -> DataFrame:
        prior_days = _prior_days_window(keys)
        return (
            daily_counts.groupBy(*keys, "event_date")
            .agg(F.expr("sum(runs) AS runs"), F.expr("sum(breakdowns) AS breakdowns"))
            .selectExpr(
                f"'{predictor}' AS predictor",
                f"sum(breakdowns) OVER ({prior_days}) / sum(runs) OVER ({prior_days}) AS score",
                "runs",
                "breakdowns",
            )
            .filter("score IS NOT NULL")
        )

    return roc_auc(
        union_by_name(score_runs(*item) for item in PREDICTORS.items()),
        list(PREDICTORS),
    )


def backtest_cycle_time_mae(runs: DataFrame) -> DataFrame:
    """Return the MAE per type and day when predicting the type's mean duration on prior days."""
    keys = ["type", "event_date"]
    histogram = materialize(
        runs.groupBy(
            "type", F.expr("date(ended_at) AS event_date"), "duration_minutes"
        ).count()
    )
    prior_days = _prior_days_window(["type"])
    predictions = (
        histogram.groupBy(keys)
        .agg(
            F.expr("sum(count) AS runs"),
            F.expr("sum(count * duration_minutes) AS minutes"),
        )
        .selectExpr(
            *keys,
            f"coalesce(sum(runs) OVER ({prior_days}), 0) AS training_runs",
            f"sum(minutes) OVER ({prior_days}) / sum(runs) OVER ({prior_days}) AS predicted_minutes",
        )
    )
    mae_expr = "sum(count * abs(predicted_minutes - duration_minutes)) / sum(count)"
    return (
        join_lookup(histogram, predictions, keys)
        .groupBy(keys)
        .agg(
            F.expr("max(training_runs) AS training_runs"),
            F.expr("sum(count) AS test_runs"),
            F.expr("max(predicted_minutes) AS predicted_minutes"),
            F.expr(f"{mae_expr} AS mae_minutes"),
        )
    )


def _prior_days_window(keys: Sequence[str]) -> str:
    """Return a window spec over a group's prior days. Assumes one row per group and day."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"PARTITION BY {', '.join(keys)} ORDER BY event_date {frame}"
