"""Bounded, deterministic document sampling for classifier training."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.columns import sanitize_text
from txnrisk.sources.scratch import checkpointed

_NUM_TRAINING_PARTITIONS = 4


def uniform_draw(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(*cols) / 2.0**64 + 0.5


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` rows with the smallest hash of the unique column `key`, ordered by hash.

    Rows are prefiltered with a generous cutoff, as otherwise every task would send its top rows to a single task.
    """
    draw = uniform_draw(key)
    return (
        df.filter(draw <= (2 * limit + 100) / max(df.count(), 1))
        .orderBy(draw, key)
        .limit(limit)
    )


def sample_by_id(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` candidates by hash and join in their `text` on `doc_id`.

    Sampling uses only ids, and the bounded sample can be broadcast, so no text is shuffled.
    """
    sampled = sample_by_hash(candidates, "doc_id", limit)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_text())
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return `text` and `label` for at most `limit` labelled documents.

    `labels` must have `doc_id` and `label`. Labels other than 0 and 1, and those with no matching document, are
    ignored. A document with both labels is treated as 1.
    """
    valid = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    matched = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    return sample_by_id(docs, matched, limit).select("text", "label")


def checkpoint_for_training(examples: DataFrame) -> AbstractContextManager[DataFrame]:
    """Deterministically partition, sort and checkpoint a bounded DataFrame so any cluster fits the same model."""
    partition_id = F.pmod(
        F.xxhash64(*examples.columns), F.lit(_NUM_TRAINING_PARTITIONS)
    ).cast("int")
    return checkpointed(
        examples.repartitionById(
            _NUM_TRAINING_PARTITIONS, partition_id
        ).sortWithinPartitions(*examples.columns)
    )
