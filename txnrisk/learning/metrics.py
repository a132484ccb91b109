"""Binary classification metrics computed from rows with a `score` and a label.

Every metric takes grouping columns `group_cols` and evaluates all groups at once. No metric sorts a
whole group in a single task, and scores are not sampled or binned unless the function name implies it.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions.numeric import ratio_or_zero
from txnrisk.operators.feature_checks import filter_labelled
from txnrisk.operators.running import (
    BLOCK_COLUMN,
    assign_range_blocks,
    one_task_per_block,
    running_sums,
    sum_before,
)
from txnrisk.schema import LABEL

DECISION_THRESHOLD = 0.5
METRIC_DIGITS = 4

# Fraud rows in a block outrank the legitimate rows of all lower blocks. The list has one entry per shuffle partition.
_CROSS_BLOCK_CONCORDANT_PAIRS = f"""
    aggregate(
        sort_array(collect_list(struct({BLOCK_COLUMN}, fraud_rows, legit_rows))),
        named_struct('lower', 0D, 'wins', 0D),
        (so_far, block) -> named_struct(
            'lower', so_far.lower + block.legit_rows, 'wins', so_far.wins + block.fraud_rows * so_far.lower
        )
    ).wins
"""


def is_flagged(
    score_col: str = "score", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return whether the score predicts fraud, i.e. is strictly greater than the threshold."""
    return F.col(score_col) > threshold


def usable_scores(holdout_df: DataFrame) -> DataFrame:
    """Return the deduplicated predictions that have a label and a score in [0, 1]."""
    return filter_labelled(holdout_df).filter(F.col("score").between(0, 1)).distinct()


def outcomes(flagged: Column) -> dict[str, Column]:
    """Return a 0/1 indicator column for each of the four confusion matrix cells."""
    cell_index = F.col(LABEL) * 2 + flagged.cast("int")
    return {
        name: (cell_index == index).cast("int")
        for index, name in enumerate(schema.CONFUSION)
    }


def _precision_recall_f1(
    tp_col: str = "true_positives",
    fp_col: str = "false_positives",
    fn_col: str = "false_negatives",
) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(tp * 2, tp * 2 + fp + fn),
    }


def _sum_columns(exprs: Mapping[str, Column]) -> list[Column]:
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in exprs.items()
    ]


def _class_indicators() -> dict[str, Column]:
    return {"fraud_rows": F.col(LABEL), "legit_rows": 1 - F.col(LABEL)}


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `fraud_rows`, `legit_rows`, the exact `roc_auc` and any `extra_sums` per group in the same pass.

    The AUC is the fraction of (fraud, legitimate) pairs in which the fraud scores higher, with ties counted as half.
    It is null if a class is missing. Concordant pairs are counted within ordered score blocks, then across blocks.
    """
    sum_exprs = _class_indicators() | dict(extra_sums or {})
    totals = _sum_columns({name: F.col(name) for name in (*sum_exprs, "wins")})
    legit_below_in_block = sum_before(
        "legit_rows", Window.partitionBy(*group_cols, BLOCK_COLUMN).orderBy("score")
    )
    return (
        assign_range_blocks(
            df.groupBy(*group_cols, "score").agg(*_sum_columns(sum_exprs)),
            group_cols,
            "score",
        )
        .transform(one_task_per_block)
        .withColumn(
            "wins",
            F.col("fraud_rows") * (legit_below_in_block + F.col("legit_rows") / 2),
        )
        .groupBy(*group_cols, BLOCK_COLUMN)
        .agg(*totals)
        .groupBy(*group_cols)
        .agg(*totals, F.expr(_CROSS_BLOCK_CONCORDANT_PAIRS).alias("wins_between"))
        .select(
            *group_cols,
            *sum_exprs,
            F.expr(
                "try_divide(wins + wins_between, double(fraud_rows) * legit_rows) AS roc_auc"
            ),
        )
    )


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the four confusion matrix counts for each group."""
    return df.groupBy(*group_cols).agg(*_sum_columns(outcomes(is_flagged())))


def _round_metrics(metrics: Mapping[str, Column]) -> dict[str, Column]:
    return {name: F.round(expr, METRIC_DIGITS) for name, expr in metrics.items()}


def binary_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and the fraud class's precision, recall and F1, rounded to four decimals."""
    return confusion_matrix(df, group_cols).withColumns(
        _round_metrics(_precision_recall_f1())
    )


def evaluate_scores(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each group's eight-field metrics record, which is stored and checked by the quality gate."""
    return (
        roc_auc(df, group_cols, outcomes(is_flagged()))
        .withColumns(
            _round_metrics(_precision_recall_f1() | {"roc_auc": F.col("roc_auc")})
        )
        .select(*group_cols, *schema.METRICS.names)
    )


def classification_report(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group: each class, their macro and weighted averages, and accuracy in the F1 column."""
    tn, fp, fn, tp = map(F.col, schema.CONFUSION)
    legit = _precision_recall_f1("true_negatives", "false_negatives", "false_positives")
    fraud = _precision_recall_f1()
    n_legit, n_fraud = tn + fp, fn + tp
    n_total = n_legit + n_fraud
    null_metric = F.lit(None).cast("double")
    report = {
        "legit": (legit, n_legit),
        "fraud": (fraud, n_fraud),
        "accuracy": (
            {
                "precision": null_metric,
                "recall": null_metric,
                "f1": (tn + tp) / n_total,
            },
            n_total,
        ),
        "macro avg": (
            {name: (legit[name] + fraud[name]) / 2 for name in fraud},
            n_total,
        ),
        "weighted avg": (
            {
                name: (legit[name] * n_legit + fraud[name] * n_fraud) / n_total
                for name in fraud
            },
            n_total,
        ),
    }
    report_rows = (
        F.struct(
            F.lit(title).alias("report_row"),
            *(rates[name].alias(name) for name in fraud),
            support.alias("support"),
        )
        for title, (rates, support) in report.items()
    )
    return confusion_matrix(df, group_cols).select(
        *group_cols, F.inline(F.array(*report_rows))
    )


def _compute_roc_points(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    score_counts_df = df.groupBy(*group_cols, "score").agg(
        *_sum_columns(_class_indicators())
    )
    return running_sums(
        score_counts_df, group_cols, F.desc("score"), ["fraud_rows", "legit_rows"]
    ).withColumns(
        {
            "true_positives": F.col("fraud_rows_before") + F.col("fraud_rows"),
            "false_positives": F.col("legit_rows_before") + F.col("legit_rows"),
        }
    )


def roc_curve(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, with the counts and rates from flagging that score and above."""
    return _compute_roc_points(df, group_cols).select(
        *group_cols,
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "fraud_rows_total").alias("true_positive_rate"),
        F.try_divide("false_positives", "legit_rows_total").alias(
            "false_positive_rate"
        ),
    )


def precision_recall_summary(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute average precision and the best recall at an FPR of at most 1%; both are null without fraud rows."""
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    n_fraud = F.sum("fraud_rows")
    tp_at_1pct_fpr = F.max(
        F.when(fp * 100 <= F.col("legit_rows_total"), tp).otherwise(0)
    )
    return (
        _compute_roc_points(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_fraud.alias("fraud_rows"),
            F.sum("legit_rows").alias("legit_rows"),
            F.try_divide(F.sum(tp / (tp + fp) * F.col("fraud_rows")), n_fraud).alias(
                "average_precision"
            ),
            F.try_divide(tp_at_1pct_fpr, n_fraud).alias("recall_at_1pct_fpr"),
        )
    )


def roc_auc_confidence(
    df: DataFrame, group_cols: Sequence[str] = (), confidence_level: float = 0.95
) -> DataFrame:
    """Compute the AUC with its standard error and confidence interval, following DeLong et al. (1988).

    A row's placement value is the fraction of the other class it is correctly ranked against. The AUC is the
    mean placement of either class. Its variance is derived from the placement variances and needs two rows per class.
    """
    placements_df = _compute_roc_points(df, group_cols).withColumns(
        {
            "fraud_place": F.expr(
                "1 - try_divide(legit_rows_before + legit_rows / 2, legit_rows_total)"
            ),
            "legit_place": F.expr(
                "try_divide(fraud_rows_before + fraud_rows / 2, fraud_rows_total)"
            ),
        }
    )

    def raw_moment(label: str, power: int) -> Column:
        return F.expr(
            f"try_divide(sum({label}_rows * pow({label}_place, {power})), sum({label}_rows))"
        )

    def variance_component(label: str) -> Column:
        return F.try_divide(
            F.abs(raw_moment(label, 2) - raw_moment(label, 1) ** 2),
            F.sum(f"{label}_rows") - 1,
        )

    auc = F.col("roc_auc")
    margin_of_error = F.col("standard_error") * NormalDist().inv_cdf(
        (1 + confidence_level) / 2
    )
    return (
        placements_df.groupBy(*group_cols)
        .agg(
            F.sum("fraud_rows").alias("fraud_rows"),
            F.sum("legit_rows").alias("legit_rows"),
            raw_moment("fraud", 1).alias("roc_auc"),
            F.sqrt(variance_component("fraud") + variance_component("legit")).alias(
                "standard_error"
            ),
        )
        .withColumn(
            "auc_low",
            F.when(auc - margin_of_error < 0, 0.0).otherwise(auc - margin_of_error),
        )
        .withColumn(
            "auc_high",
            F.when(auc + margin_of_error > 1, 1.0).otherwise(auc + margin_of_error),
        )
    )


def threshold_sweep(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and rates at thresholds 0.00 to 0.99, marking the lowest with the best F1."""
    nearest_pct = F.rint(F.col("score") * 100)
    thresholds_below = nearest_pct.cast("int") + (
        F.col("score") > nearest_pct / 100
    ).cast("int")
    indicators = outcomes(F.col("threshold_pct") < F.col("thresholds_below"))
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("f1"), "threshold_pct")
    return (
        df.groupBy(*group_cols, LABEL, thresholds_below.alias("thresholds_below"))
        .count()
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(99))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            *_sum_columns(
                {
                    name: indicator * F.col("count")
                    for name, indicator in indicators.items()
                }
            )
        )
        .withColumns(_precision_recall_f1())
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def reliability_curve(
    df: DataFrame, group_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the predicted fraud rate, observed fraud rate and Brier score for each score bin."""
    bin_index = sum(
        (F.col("score") >= edge / n_bins).cast("int") for edge in range(1, n_bins)
    )
    return df.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg("score").alias("mean_score"),
        F.avg(LABEL).alias("fraud_rate"),
        F.avg((F.col("score") - F.col(LABEL)) ** 2).alias("brier"),
    )


def approx_roc_auc(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    n_quantiles: int = 1_000,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate the AUC from one quantile sketch per class, with bounds guaranteed to contain the exact value.

    Each class is summarized by `n_quantiles` quantiles, which adapt to skewed score distributions.
    This shifts its CDF by at most half a quantile step plus the sketch's rank error, and the AUC by
    at most the sum of both classes' shifts. The rank error is doubled as a safety margin.
    """
    error_bound = 2 * (0.5 / n_quantiles + 2 / accuracy)
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    quantiles_df = (
        df.groupBy(*group_cols, LABEL)
        .agg(
            *_sum_columns(_class_indicators()),
            F.percentile_approx("score", midpoints, accuracy).alias("scores"),
        )
        .withColumn("score", F.explode("scores"))
    )
    legit_indicator = 1 - F.col(LABEL)
    group_window = Window.partitionBy(*group_cols)
    cumulative_legit = F.sum(legit_indicator).over(group_window.orderBy("score"))
    tied_legit = F.sum(legit_indicator).over(Window.partitionBy(*group_cols, "score"))
    has_both_classes = (F.max("fraud_rows") > 0) & (F.max("legit_rows") > 0)
    estimate = F.sum("wins") / n_quantiles**2
    return (
        quantiles_df.withColumn(
            "wins", F.col(LABEL) * (cumulative_legit - tied_legit / 2)
        )
        .groupBy(*group_cols)
        .agg(
            F.max("fraud_rows").alias("fraud_rows"),
            F.max("legit_rows").alias("legit_rows"),
            F.when(has_both_classes, estimate).alias("approx_auc"),
            F.when(
                has_both_classes, F.greatest(estimate - error_bound, F.lit(0.0))
            ).alias("auc_low"),
            F.when(has_both_classes, F.least(estimate + error_bound, F.lit(1.0))).alias(
                "auc_high"
            ),
        )
    )
