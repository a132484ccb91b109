"""Model validation: cross-validation, out-of-time validation, backtesting and leakage checks."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.functions.frames import create_empty_df, union_all
from txnrisk.learning import sampling
from txnrisk.learning.classifier import (
    Classifier,
    Settings,
    score_transactions,
    train_classifier,
    train_classifiers,
)
from txnrisk.learning.gate import decision
from txnrisk.learning.metrics import evaluate_scores, roc_auc
from txnrisk.operators.feature_checks import filter_labelled
from txnrisk.operators.running import exact_quantiles
from txnrisk.schema import DATE, DOUBLE, FEATURES, INT, LABEL, LONG, struct
from txnrisk.sources.scratch import materialize


def _score_holdout(classifier: Classifier, holdout_df: DataFrame, **tags) -> DataFrame:
    """Score holdout rows and return their label and `score`, with `tags` as literal columns."""
    scored_df = score_transactions(classifier, holdout_df)
    tag_cols = (F.lit(value).alias(name) for name, value in tags.items())
    return scored_df.select(*tag_cols, LABEL, F.col("probability").alias("score"))


def _with_gate_decision(metrics_df: DataFrame) -> DataFrame:
    n_fraud = F.col("true_positives") + F.col("false_negatives")
    return metrics_df.withColumns(
        {
            "train_rows": F.col("train_rows").cast("long"),
            "test_rows": n_fraud + F.col("true_negatives") + F.col("false_positives"),
            "test_frauds": n_fraud,
            "decision": decision(F.col("roc_auc")),
        }
    )


def hyperparameter_search(
    train_df: DataFrame,
    depths: Sequence[int] = (4, 6),
    fraud_weights: Sequence[int] = (1, 10),
    n_folds: int = 3,
    settings: Settings = Settings(),
) -> DataFrame:
    """Cross-validate each depth and fraud weight on the same stratified folds; ties go to the simpler model."""
    folds_df = materialize(
        sampling.assign_stratified_folds(train_df, n_folds, settings.seed), "folds"
    )

    grid = list(product(depths, fraud_weights, range(n_folds)))
    fold = F.col("fold")
    trials = [
        (
            folds_df.filter(fold != fold_id),
            replace(settings, max_depth=depth, fraud_weight=weight),
        )
        for depth, weight, fold_id in grid
    ]
    scored_dfs = [
        _score_holdout(
            classifier,
            folds_df.filter(fold == fold_id),
            max_depth=depth,
            fraud_weight=weight,
            fold=fold_id,
        )
        for classifier, (depth, weight, fold_id) in zip(train_classifiers(trials), grid)
    ]
    param_cols = ["max_depth", "fraud_weight"]
    fold_metrics_df = roc_auc(
        union_all(scored_dfs), [*param_cols, "fold"], {"rows": F.lit(1)}
    )
    summary_df = fold_metrics_df.groupBy(*param_cols).agg(
        F.sum("rows").alias("validated_rows"),
        F.avg("roc_auc").alias("mean_auc"),
        F.min("roc_auc").alias("min_auc"),
        F.max("roc_auc").alias("max_auc"),
    )
    summary_df = materialize(summary_df, "search")
    best_depth, best_weight = (
        summary_df.orderBy(F.desc("mean_auc"), *param_cols).select(*param_cols).first()
    )
    return summary_df.withColumn(
        "is_best",
        (F.col("max_depth") == best_depth) & (F.col("fraud_weight") == best_weight),
    )


def out_of_time_validation(
    features_df: DataFrame, settings: Settings = Settings(), n_splits: int = 5
) -> DataFrame:
    """Split the rows chronologically into `n_splits` equal parts, train on the earlier parts and score the last.

    With point-in-time features, this reflects how the model will perform on future transactions.
    """
    df = materialize(filter_labelled(features_df), "features")
    event_micros = F.unix_micros("timestamp")
    timestamp_counts_df = df.groupBy(event_micros.alias("value")).agg(
        F.count("*").alias("row_count")
    )
    cutoff = (
        exact_quantiles(timestamp_counts_df, [], n_splits)
        .agg(F.max("value"))
        .first()[0]
    )
    classifier = train_classifier(df.filter(event_micros <= cutoff), settings)
    return score_transactions(classifier, df.filter(event_micros > cutoff)).select(
        "transaction_id", "timestamp", LABEL, "probability", "prediction"
    )


def monthly_retrain_backtest(
    features_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the metrics and gate decision for each month after the first, training on all earlier months."""
    spark = features_df.sparkSession
    month = F.col("month_start")
    df = materialize(
        filter_labelled(features_df).withColumn(
            "month_start", utc.month_start("timestamp")
        ),
        "features",
    )
    month_counts = dict(df.groupBy(month).count().collect())
    test_months = sorted(month_counts)[1:]
    classifiers = train_classifiers(
        [(df.filter(month < test_month), settings) for test_month in test_months]
    )

    def score_month(test_month: date, classifier: Classifier) -> DataFrame:
        n_train = sum(
            count
            for month_start, count in month_counts.items()
            if month_start < test_month
        )
        tags = {"month_start": test_month, "train_rows": n_train}
        return _score_holdout(classifier, df.filter(month == test_month), **tags)

    empty_df = create_empty_df(
        spark, struct(month_start=DATE, train_rows=LONG, is_fraud=INT, score=DOUBLE)
    )
    scored_df = union_all([empty_df, *map(score_month, test_months, classifiers)])
    return _with_gate_decision(
        evaluate_scores(scored_df, ["month_start", "train_rows"])
    ).select(
        "month_start",
        "train_rows",
        "test_rows",
        "test_frauds",
        *schema.METRICS.names,
        "decision"
    )


def shuffled_label_check(gold: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train on permuted labels and apply the quality gate. An AUC far from 0.5 indicates leakage in the pipeline.

    `gold` is scanned several times and should be a materialized table.
    """
    feature_cols = [
        name for name in FEATURES if name not in schema.LABEL_DERIVED_FEATURES
    ]
    permuted_df = sampling.shuffle_labels(
        gold.select("transaction_id", *feature_cols, LABEL), settings.seed
    )
    split_df = sampling.stratified_split(permuted_df, settings.test_size, settings.seed)
    train_df, holdout_df = (
        split_df.filter(F.col("split") == split)
        for split in (sampling.TRAIN, sampling.TEST)
    )
    tags = {"n_features": len(feature_cols), "train_rows": train_df.count()}
    scored_df = _score_holdout(
        train_classifier(train_df, settings, feature_cols), holdout_df, **tags
    )
    return _with_gate_decision(evaluate_scores(scored_df, list(tags))).select(
        *tags, "test_rows", "test_frauds", "roc_auc", "decision"
    )
