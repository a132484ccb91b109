"""Validate gold features before training: ranges, drift, correlation and training-serving skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import utc
from txnrisk.functions.numeric import snap_to_zero, stable_stddev, zero_if_missing
from txnrisk.operators.running import exact_quantiles
from txnrisk.schema import DOUBLE, FEATURES, LABEL, LONG, struct
from txnrisk.sources.scratch import materialize

# Full-history profiles are the same in every month, so only these features can drift.
DRIFT_FEATURES = (
    "amount",
    "is_foreign",
    "is_night",
    "is_weekend",
    "is_high_value",
    "hour_of_day",
    "day_of_week",
    "merchant_category_enc",
    "txn_count_1h",
    "txn_count_24h",
    "txn_count_7d",
)

_SUMMARY_MEANS = {
    "avg_amount": ("amount", 2),
    "avg_amount_ratio": ("amount_vs_avg_ratio", 2),
    "avg_txn_1h": ("txn_count_1h", 2),
    "avg_txn_24h": ("txn_count_24h", 2),
    "foreign_rate": ("is_foreign", 2),
    "night_rate": ("is_night", 2),
    "merchant_fraud_rate": ("merchant_fraud_rate", 4),
}
_CO_MOMENTS_SCHEMA = struct(
    a=LONG,
    b=LONG,
    n=LONG,
    mean_a=DOUBLE,
    mean_b=DOUBLE,
    aa=DOUBLE,
    bb=DOUBLE,
    ab=DOUBLE,
)


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return rows.filter(F.col(LABEL).isin(0, 1))


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the model input as an array of doubles, filling missing values with 0."""
    return F.expr(f"array({', '.join(map(zero_if_missing, features))})")


def feature_name(index_column: str, features: Sequence[str] = FEATURES) -> Column:
    """Look up a feature's name by its index in `feature_array`."""
    return F.expr(f"array({', '.join(map(repr, features))})[{index_column}]")


def feature_summary(gold: DataFrame) -> DataFrame:
    """Return the row count and rounded means of the most discriminative features for each label."""
    means = (
        F.round(F.avg(column), digits).alias(name)
        for name, (column, digits) in _SUMMARY_MEANS.items()
    )
    return gold.groupBy(LABEL).agg(F.count("*").alias("count"), *means).orderBy(LABEL)


def _describe(rows: DataFrame, values: Column, group_column: str) -> DataFrame:
    """Compute counts, range, mean and sample standard deviation per group and feature of an array column."""
    return (
        rows.select(group_column, F.posexplode(values).alias("feature", "value"))
        .groupBy(group_column, "feature")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("value").isNull()).alias("null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            snap_to_zero(F.avg("value")).alias("mean_value"),
            snap_to_zero(stable_stddev("value")).alias("std_value"),
        )
        .withColumn("feature", feature_name("feature"))
    )


def feature_profile(gold: DataFrame) -> DataFrame:
    """Compute row and null counts, range, mean and standard deviation per label and feature, before filling nulls."""
    return _describe(gold, F.array(*FEATURES).cast("array<double>"), LABEL)


def serving_feature_skew(gold: DataFrame, served: DataFrame) -> DataFrame:
    """Compute each feature's mean shift from training to `served.features`, in training standard deviations."""
    training = filter_labelled(gold).select(
        F.lit(True).alias("is_training"), feature_array().alias("features")
    )
    stats = _describe(
        training.union(served.select(F.lit(False), "features")),
        F.col("features"),
        "is_training",
    )
    all_features = gold.sparkSession.range(len(FEATURES), numPartitions=1).select(
        feature_name("id").alias("feature")
    )

    def get_statistic(is_training: bool, statistic: str) -> Column:
        return F.max(F.when(F.col("is_training") == is_training, F.col(statistic)))

    return (
        stats.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.coalesce(get_statistic(True, "row_count"), F.lit(0)).alias("train_rows"),
            F.coalesce(get_statistic(False, "row_count"), F.lit(0)).alias(
                "served_rows"
            ),
            get_statistic(True, "mean_value").alias("train_mean"),
            get_statistic(True, "std_value").alias("train_std"),
            get_statistic(False, "mean_value").alias("served_mean"),
        )
        .withColumn(
            "shift",
            F.try_divide(F.col("served_mean") - F.col("train_mean"), "train_std"),
        )
    )


def feature_drift(
    gold: DataFrame, features: Sequence[str] = DRIFT_FEATURES, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for every later month against the first month.

    Bin edges are the first month's exact quantiles, deciles by default. A pseudocount of 0.5 is added
    to every bin so that the PSI stays finite when a bin is empty.
    """
    month = utc.month_start("timestamp").alias("month_start")
    value_counts = materialize(
        gold.select(
            month, F.posexplode(feature_array(features)).alias("feature", "value")
        )
        .groupBy("month_start", "feature", "value")
        .agg(F.count("*").alias("row_count")),
        "value-counts",
    )
    is_baseline = (
        F.col("month_start") == value_counts.agg(F.min("month_start")).first()[0]
    )
    bin_edges = (
        exact_quantiles(value_counts.filter(is_baseline), ["feature"], num_bins)
        .groupBy("feature")
        .agg(F.collect_set("value").alias("edges"))
    )
    # The broadcast side has one row per feature, each with fewer than `num_bins` edges.
    binned = value_counts.join(F.broadcast(bin_edges), "feature").withColumns(
        {
            "bins": F.size("edges") + 1,
            "own_bin": F.size(F.filter("edges", lambda edge: edge < F.col("value"))),
        }
    )
    histograms = binned.groupBy("feature", "month_start", "bins").agg(
        F.sum("row_count").alias("row_count"),
        F.array(
            *(
                F.expr(f"sum(if(own_bin = {bin_index}, row_count, 0))")
                for bin_index in range(num_bins)
            )
        ).alias("histogram"),
    )
    proportions = F.expr(
        "transform(slice(histogram, 1, bins), n -> (n + 0.5D) / (row_count + 0.5D * bins))"
    )
    psi = F.expr(
        "aggregate(zip_with(shares, baseline, (p, q) -> (p - q) * ln(p / q)), 0D, (sum, term) -> sum + term)"
    )
    return (
        histograms.withColumn("shares", proportions)
        .withColumn(
            "baseline",
            F.first("shares").over(
                Window.partitionBy("feature").orderBy("month_start")
            ),
        )
        .filter(~is_baseline)
        .withColumn("feature", feature_name("feature", features))
        .select("feature", "month_start", "row_count", "bins", psi.alias("psi"))
    )


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row count, means and centred cross products, with one row per column pair.

    Values are shifted by the partition's first row for numerical stability. This also makes the sums
    for a constant column exactly 0.
    """
    first_row = None
    count = 0
    sums = 0.0
    products = 0.0
    for batch in batches:
        values = np.column_stack([column.to_numpy() for column in batch.columns])
        first_row = values[0] if first_row is None else first_row
        offsets = values - first_row
        count = count + len(offsets)
        sums = sums + offsets.sum(axis=0)
        products = products + offsets.T @ offsets
    if count:
        means = first_row + sums / count
        co_moments = products - np.outer(sums, sums) / count
        a, b = np.triu_indices(len(means), k=1)
        columns = [
            a,
            b,
            np.full(len(a), count),
            means[a],
            means[b],
            co_moments[a, a],
            co_moments[b, b],
            co_moments[a, b],
        ]
        yield pa.record_batch(columns, names=_CO_MOMENTS_SCHEMA.names)


def feature_correlation(gold: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations across the features and label; null if either variable is constant."""
    variables = (*FEATURES, LABEL)
    partition_stats = (
        filter_labelled(gold)
        .selectExpr(*(f"{zero_if_missing(name)} AS {name}" for name in variables))
        .mapInArrow(_co_moments, _CO_MOMENTS_SCHEMA)
    )
    pair_window = Window.partitionBy("a", "b")
    partition_stats = partition_stats.withColumns(
        {
            f"mean_{v}": F.col(f"mean_{v}")
            - F.max_by(f"mean_{v}", "n").over(pair_window)
            for v in "ab"
        }
    )

    def merge_co_moments(x: str, y: str) -> Column:
        return F.expr(
            f"sum({x}{y} + n * mean_{x} * mean_{y}) - sum(n * mean_{x}) * sum(n * mean_{y}) / sum(n)"
        )

    coefficient = F.try_divide(
        merge_co_moments("a", "b"),
        F.sqrt(merge_co_moments("a", "a")) * F.sqrt(merge_co_moments("b", "b")),
    )
    all_pairs = gold.sparkSession.range(1, len(variables), numPartitions=1).selectExpr(
        "explode(sequence(0, id - 1)) AS a", "id AS b"
    )
    return (
        partition_stats.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(coefficient.alias("r"))
        .select(
            feature_name("a", variables).alias("variable_a"),
            feature_name("b", variables).alias("variable_b"),
            F.when(F.abs("r") > 1, F.signum("r"))
            .otherwise(snap_to_zero(F.col("r")))
            .alias("correlation"),
        )
    )
