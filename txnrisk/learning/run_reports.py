"""Reports that join a run's holdout predictions to transactions and compare them with other runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import money
from txnrisk.learning.metrics import is_flagged, outcomes, roc_auc
from txnrisk.operators.running import running_sums
from txnrisk.operators.skew import find_hot_keys
from txnrisk.schema import LABEL
from txnrisk.sources.scratch import materialize

REVIEW_COST = 5.0

_AMOUNT_TO_OUTCOME = {
    "caught_amount": "true_positives",
    "missed_amount": "false_negatives",
    "blocked_legit_amount": "false_positives",
}
_THRESHOLD_COLUMNS = (
    "threshold",
    "flagged_rows",
    "caught_frauds",
    "missed_amount",
    "total_cost",
)


def compute_metrics_by_category(
    scored_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, the caught, missed and blocked amounts, and AUC per run and merchant category."""
    indicators = outcomes(is_flagged())
    sum_exprs = indicators | {
        name: indicators[cell] * F.col("amount")
        for name, cell in _AMOUNT_TO_OUTCOME.items()
    }
    enriched_df = scored_df.join(
        silver_df.select("transaction_id", "merchant_category", "amount"),
        "transaction_id",
    )
    group_cols = ["run_id", "merchant_category"]
    return roc_auc(enriched_df, group_cols, sum_exprs).select(
        *group_cols, *sum_exprs, "roc_auc"
    )


def find_cost_optimal_threshold(
    scored_df: DataFrame, silver_df: DataFrame, review_cost: float = REVIEW_COST
) -> DataFrame:
    """Find each run's inclusive score threshold that minimizes missed fraud plus `review_cost` per flagged payment.

    The candidates are every distinct score and flagging nothing (a null threshold). Costs are compared in cents,
    with ties broken by fewest reviews. `default_cost` is the cost at the default decision threshold.
    """
    fraud = F.col(LABEL)
    exprs = {
        "rows": F.lit(1),
        "frauds": fraud,
        "cents": fraud * money.cents(),
        "sub_cents": fraud * money.sub_cents(),
    }
    enriched_df = scored_df.join(
        silver_df.select("transaction_id", "amount"), "transaction_id"
    )
    totals_df = enriched_df.groupBy("run_id", "score").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )

    def build_candidate(threshold: Column, flagged: dict[str, Column]) -> Column:
        missed = money.combine_cent_sums(
            *(F.col(f"{part}_total") - flagged[part] for part in ("cents", "sub_cents"))
        )
        cost = missed + flagged["rows"] * review_cost
        sort_keys = {"cents": F.rint(cost * 100), "flagged_rows": flagged["rows"]}
        output_fields = dict(
            zip(
                _THRESHOLD_COLUMNS,
                (threshold, flagged["rows"], flagged["frauds"], missed, cost),
            )
        )
        return F.struct(
            *(expr.alias(name) for name, expr in (sort_keys | output_fields).items())
        )

    candidate = build_candidate(
        F.col("score"), {name: F.col(f"{name}_before") + F.col(name) for name in exprs}
    )
    baseline = F.min(
        build_candidate(
            F.lit(None).cast("double"), dict.fromkeys(exprs, F.lit(0).cast("long"))
        )
    )
    default_cost = F.coalesce(
        F.min_by(candidate, F.when(is_flagged(), F.col("score"))), baseline
    )["total_cost"]
    best_candidate = F.least(F.min(candidate), baseline)
    best_cols = (best_candidate[name].alias(name) for name in _THRESHOLD_COLUMNS)
    by_run = running_sums(totals_df, ["run_id"], F.desc("score"), list(exprs)).groupBy(
        "run_id"
    )
    return by_run.agg(
        F.sum("rows").alias("row_count"), *best_cols, default_cost.alias("default_cost")
    )


def compare_challenger_runs(scored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compare each scored run with the previous one on the transactions both scored, using the newer labels."""
    run_window = Window.partitionBy("tenant", "model_name").orderBy(
        "started_at", "run_id"
    )
    scored_df = scored_df.withColumnRenamed("run_id", "scored_by")
    run_counts_df = materialize(scored_df.groupBy("scored_by").count(), "run-sizes")
    pairs_df = (
        runs_df.join(run_counts_df, F.col("run_id") == F.col("scored_by"), "left_semi")
        .select("run_id", F.lag("run_id").over(run_window).alias("previous_run_id"))
        .filter(F.col("previous_run_id").isNotNull())
    )
    roles_df = pairs_df.selectExpr(
        "run_id",
        "stack(2, run_id, true, previous_run_id, false) AS (scored_by, is_newer)",
    )

    def get_value(is_newer: bool, col_name: str) -> Column:
        return F.max(F.when(F.col("is_newer") == is_newer, F.col(col_name)))

    paired_scores_df = (
        find_hot_keys(run_counts_df, "scored_by", weight=F.col("count"))
        .join(scored_df, roles_df, spread_by="transaction_id", how="inner")
        .groupBy("run_id", "transaction_id")
        .agg(
            get_value(True, LABEL).alias(LABEL),
            get_value(True, "score").alias("newer"),
            get_value(False, "score").alias("older"),
        )
        .dropna(subset=["newer", "older"])
        .selectExpr("*", "stack(2, true, newer, false, older) AS (is_newer, score)")
    )
    newer_flagged = is_flagged("newer")
    older_flagged = is_flagged("older")
    is_fraud = F.col(LABEL) == 1
    changes = {
        "disagreements": newer_flagged != older_flagged,
        "newly_caught": is_fraud & newer_flagged & ~older_flagged,
        "newly_missed": is_fraud & older_flagged & ~newer_flagged,
    }
    count_exprs = {"shared_rows": F.lit(1)} | {
        name: condition.cast("int") for name, condition in changes.items()
    }
    metrics_df = (
        roc_auc(paired_scores_df, ["run_id", "is_newer"], count_exprs)
        .groupBy("run_id")
        .agg(
            get_value(True, "roc_auc").alias("roc_auc"),
            get_value(False, "roc_auc").alias("previous_roc_auc"),
            *(get_value(True, name).alias(name) for name in count_exprs),
        )
    )
    return (
        pairs_df.join(metrics_df, "run_id", "left")
        .fillna(0, list(count_exprs))
        .select(
            "run_id",
            "previous_run_id",
            "shared_rows",
            "roc_auc",
            "previous_roc_auc",
            *changes,
        )
    )
