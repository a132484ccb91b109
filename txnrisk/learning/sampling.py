"""Seeded train/test splits, folds and label permutations with exact sizes.

Rows are ordered by a hash of the transaction id, so results depend only on the data and the seed,
not on row order, partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.feature_checks import filter_labelled
from txnrisk.operators.running import sum_before
from txnrisk.schema import FEATURES, LABEL
from txnrisk.session import shuffle_partitions

SEED = 42
TEST_SIZE = 0.2
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_MAX_BUCKET_BITS = 19


def random_draw(salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash per transaction, independent across salts and seeds."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), "transaction_id")


def with_random_position(
    df: DataFrame, salt: str, seed: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `position` column that numbers the rows of each group in random order.

    The leading hash bits split each group into evenly sized buckets that are numbered in parallel. Only the
    bucket counts go through a single window and are broadcast, so `group_cols` must have low cardinality.
    """
    bucket_bits = min(
        (64 * shuffle_partitions(df.sparkSession)).bit_length(), _MAX_BUCKET_BITS
    )
    id_hash = random_draw(salt, seed)
    bucketed_df = df.withColumn("_bucket", F.shiftright(id_hash, 64 - bucket_bits))
    offset = sum_before("count", Window.partitionBy(*group_cols).orderBy("_bucket"))
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_bucket")
        .count()
        .select(*group_cols, "_bucket", offset.alias("_offset"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*group_cols, "_bucket").orderBy(id_hash, "transaction_id")
    )
    return bucketed_df.join(F.broadcast(offsets_df), [*group_cols, "_bucket"]).select(
        *df.columns, (F.col("_offset") + rank_in_bucket).alias("position")
    )


def compute_holdout_quotas(
    class_counts: Mapping[int, int], test_size: float
) -> dict[int, int]:
    """Return the test row count per label. The total is rounded up and the fraud count is rounded half up."""
    if not 0 < test_size < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_size}")
    n_total = sum(class_counts.values())
    n_test = math.ceil(n_total * Fraction(str(test_size)))
    n_test_fraud = (
        (2 * n_test * class_counts.get(1, 0) + n_total) // (2 * n_total)
        if n_total
        else 0
    )
    return {0: n_test - n_test_fraud, 1: n_test_fraud}


def stratified_split(
    df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a `split` column of 'train' or 'test', stratified by label.

    Each class's cutoff (its last test row) is computed from ids and labels only. Rows are then assigned by
    comparison with that cutoff, which avoids shuffling the other columns.
    """
    df = filter_labelled(df)
    id_hash = random_draw("split", seed)
    n_legit, n_fraud = df.agg(
        *(F.count_if(F.col(LABEL) == label) for label in (0, 1))
    ).first()
    quotas = compute_holdout_quotas({0: n_legit, 1: n_fraud}, test_size)
    quota = F.when(F.col(LABEL) == 1, quotas[1]).otherwise(quotas[0])
    ranked_df = with_random_position(
        df.select("transaction_id", LABEL), "split", seed, [LABEL]
    )
    cutoffs_df = ranked_df.filter(F.col("position") == quota)
    is_test = F.lit(False)
    for label, cutoff_hash, cutoff_id in cutoffs_df.select(
        LABEL, id_hash, "transaction_id"
    ).collect():
        within_cutoff = (id_hash < cutoff_hash) | (
            (id_hash == cutoff_hash) & (F.col("transaction_id") <= cutoff_id)
        )
        is_test |= (F.col(LABEL) == label) & within_cutoff
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def summarize_split(
    split_df: DataFrame,
    features: Sequence[str] = FEATURES,
    test_size: float = TEST_SIZE,
) -> DataFrame:
    """Return a one-row summary with the split sizes and the fraud rate of the training set."""
    is_training = F.col("split") == TRAIN
    return split_df.agg(
        F.count_if(is_training).alias("train_rows"),
        F.count_if(F.col("split") == TEST).alias("test_rows"),
        F.lit(len(features)).alias("n_features"),
        F.round(F.avg(F.when(is_training, F.col(LABEL))), 4).alias("fraud_rate_train"),
        F.lit(test_size).alias("test_size"),
    )


def assign_stratified_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Return the labelled rows with a 0-based `fold` column, distributing each class evenly across folds."""
    ranked_df = with_random_position(filter_labelled(df), "folds", seed, [LABEL])
    return ranked_df.withColumn("fold", (F.col("position") % n_folds).cast("int")).drop(
        "position"
    )


def shuffle_labels(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the labelled rows with their labels randomly permuted, preserving the fraud count.

    The cutoff hash for the fraud label is computed from ids only, which avoids shuffling the other columns. Full
    rows are ranked only to break a tie, when the next row has the same hash (e.g. a duplicate id).
    """
    df = filter_labelled(df)
    id_hash = random_draw("labels", seed)
    position = F.col("position")
    n_fraud = df.filter(F.col(LABEL) == 1).count()
    ranked_ids_df = with_random_position(df.select("transaction_id"), "labels", seed)
    hashes = dict(
        ranked_ids_df.filter(position.between(n_fraud, n_fraud + 1))
        .select(position, id_hash)
        .collect()
    )
    if n_fraud and hashes[n_fraud] != hashes.get(n_fraud + 1):
        return df.withColumn(LABEL, (id_hash <= hashes[n_fraud]).cast("int"))
    ranked_df = with_random_position(df, "labels", seed)
    return ranked_df.withColumn(LABEL, (position <= n_fraud).cast("int")).drop(
        "position"
    )
