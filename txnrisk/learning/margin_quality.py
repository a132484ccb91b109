"""Exact ROC AUC and log loss over arrays of margins, without exploding them into one row per margin."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.running import sum_before
from txnrisk.schema import LABEL
from txnrisk.session import shuffle_partitions

# Log-odds are compared at this precision, so floating-point summation order cannot break a tie.
MARGIN_DIGITS = 9

_SCORES_PER_RANGE = 1_000_000
_SCORES_PER_SORT = 2_000_000
_SAMPLE_ROWS_PER_RANGE = 200
_RANGE_KEYS = ["model_id", "position", "score_range"]
_RANGE_SCHEMA = "model_id long, position long, score_range long"

RangeBoundaries = Mapping[tuple[int, int], list[float]]


def _quantize_margins(margins: np.ndarray) -> np.ndarray:
    return np.sign(margins) * np.floor(np.abs(margins) * 10.0**MARGIN_DIGITS + 0.5)


def _build_score_runs(
    model_id: int, label: int, margins: np.ndarray, bounds: RangeBoundaries
) -> Iterator[pa.RecordBatch]:
    """Yield one class's sorted distinct scores and their counts for each position and score range."""
    for position, column in enumerate(np.ascontiguousarray(margins.T)):
        scores, counts = np.unique(_quantize_margins(column), return_counts=True)
        quantized_bounds = _quantize_margins(
            np.array(bounds.get((model_id, position), []))
        )
        split_indices = np.r_[0, scores.searchsorted(quantized_bounds), len(scores)]
        range_ids = np.flatnonzero(np.diff(split_indices))
        offsets = np.r_[split_indices[range_ids], len(scores)]
        loss = np.zeros(len(range_ids))
        loss[0] = np.logaddexp(0, column * (1 - 2 * label)).sum()
        yield pa.record_batch(
            {
                "model_id": np.full(len(range_ids), model_id),
                "position": np.full(len(range_ids), position),
                "score_range": range_ids,
                "label": np.full(len(range_ids), label),
                "loss": loss,
                "scores": pa.ListArray.from_arrays(offsets, scores),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
            }
        )


def _iter_sorted_runs(
    batches: Iterator[pa.RecordBatch], bounds: RangeBoundaries
) -> Iterator[pa.RecordBatch]:
    buffers, num_buffered = defaultdict(list), 0

    def flush_buffers() -> Iterator[pa.RecordBatch]:
        for key in list(buffers):
            yield from _build_score_runs(*key, np.vstack(buffers.pop(key)), bounds)

    for batch in batches:
        model_ids = batch["model_id"].to_numpy()
        labels = batch[LABEL].to_numpy()
        for model_id in np.unique(model_ids).tolist():
            for label in (0, 1):
                if len(
                    outputs := batch["outputs"].filter(
                        (model_ids == model_id) & (labels == label)
                    )
                ):
                    buffers[model_id, label].append(
                        outputs.flatten().to_numpy().reshape(len(outputs), -1)
                    )
                    num_buffered += buffers[model_id, label][-1].size
        if num_buffered >= _SCORES_PER_SORT:
            yield from flush_buffers()
            num_buffered = 0
    yield from flush_buffers()


def _compute_range_totals(runs: pa.Table) -> pa.Table:
    """Compute one score range's class counts, loss and `wins` (the Mann-Whitney U statistic for the fraud class)."""
    scores, counts = (runs[name].combine_chunks() for name in ("scores", "counts"))
    labels = runs["label"].to_numpy().repeat(scores.value_lengths().to_numpy())
    _, inverse = np.unique(scores.flatten().to_numpy(), return_inverse=True)
    negatives, positives = (
        np.bincount(inverse, counts.flatten().to_numpy() * (labels == label))
        for label in (0, 1)
    )
    totals = {
        "fraud_rows": int(positives.sum()),
        "legit_rows": int(negatives.sum()),
        "wins": (positives * (negatives.cumsum() - negatives / 2)).sum(),
        "loss": runs["loss"].to_numpy().sum(),
    }
    return pa.Table.from_pylist(
        [{name: runs[name][0].as_py() for name in _RANGE_KEYS} | totals]
    )


def compute_margin_metrics(
    rows: DataFrame, score_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Compute `scored_rows`, `roc_auc` and `log_loss` per `model_id` and margin `position` for stored, labelled rows.

    `score_fn` takes a DataFrame and its row count, and returns labels, `model_id` and margins as `outputs`. Margins
    are partitioned into ranges of bounded size, and concordant pairs are counted within each range, then across
    ranges. Range boundaries come from a sample, which affects load balancing but not the result.
    """
    row_count, bounds = rows.count(), {}
    num_ranges = math.ceil(row_count / _SCORES_PER_RANGE)
    if num_ranges > 1:
        sample_size = min(row_count, num_ranges * _SAMPLE_ROWS_PER_RANGE)
        sample = score_fn(rows.sample(sample_size / row_count, seed=0), sample_size)
        probs = F.expr(
            f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
        )
        margins = sample.select(
            "model_id", F.posexplode("outputs").alias("position", "margin")
        )
        quantiles = margins.groupBy("model_id", "position").agg(
            F.percentile_approx("margin", probs, 20 * num_ranges)
        )
        bounds = {
            (model_id, position): values
            for model_id, position, values in quantiles.collect()
        }
    runs = score_fn(rows, row_count).mapInArrow(
        lambda batches: _iter_sorted_runs(batches, bounds),
        f"{_RANGE_SCHEMA}, label long, loss double, scores array<double>, counts array<int>",
    )
    negatives_below = sum_before(
        "legit_rows", Window.partitionBy("model_id", "position").orderBy("score_range")
    )
    return (
        runs.repartition(
            max(shuffle_partitions(rows.sparkSession), num_ranges * len(bounds) // 2),
            *_RANGE_KEYS,
        )
        .groupBy(*_RANGE_KEYS)
        .applyInArrow(
            _compute_range_totals,
            f"{_RANGE_SCHEMA}, fraud_rows long, legit_rows long, wins double, loss double",
        )
        .withColumn(
            "wins", F.col("wins") + F.col("fraud_rows").cast("double") * negatives_below
        )
        .groupBy("model_id", F.col("position").cast("int").alias("position"))
        .agg(
            F.expr("coalesce(sum(fraud_rows + legit_rows), 0) AS scored_rows"),
            F.expr(
                "try_divide(sum(wins), double(sum(fraud_rows)) * sum(legit_rows)) AS roc_auc"
            ),
            F.expr("sum(loss) / sum(fraud_rows + legit_rows) AS log_loss"),
        )
    )
