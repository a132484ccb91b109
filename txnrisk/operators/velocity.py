"""Velocity features: per-user activity over the trailing hour, day and week at each payment.

Timestamps are truncated to seconds and both window bounds are inclusive, so a window contains the current
payment, all payments in the same second and those exactly one horizon earlier.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.functions import money
from txnrisk.functions.frames import any_of
from txnrisk.functions.utc import DAY, HOUR, WEEK
from txnrisk.operators.running import with_cumulative_sums
from txnrisk.operators.skew import HotKeys, find_hot_keys, with_step_results


@dataclass(frozen=True)
class Horizons:
    """Window lengths in seconds, keyed by the suffix of their `txn_count_` and `amount_sum_` columns."""

    counts: Mapping[str, int]
    sums: Mapping[str, int]

    @property
    def longest(self) -> int:
        return max([1, *self.counts.values(), *self.sums.values()])


HORIZONS = Horizons(
    counts={"1h": HOUR, "24h": DAY, "7d": WEEK}, sums={"1h": HOUR, "24h": DAY}
)
DISTINCT_COLUMNS = {
    "merchants_24h": "merchant_id",
    "countries_24h": "location_country",
    "addresses_24h": "ip_address",
}

_MAX_GAPS = 32


def _trailing_columns(window: WindowSpec, horizons: Horizons) -> dict[str, Column]:
    """Build rolling aggregates as differences of running totals, since Spark rescans a sliding frame for every row."""

    @cache
    def running_total(column: str, offset: int) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    def rolling_sum(column: str, seconds: int) -> Column:
        return running_total(column, 0) - running_total(column, -seconds - 1)

    counts = {
        f"txn_count_{name}": rolling_sum("_payments", seconds)
        for name, seconds in horizons.counts.items()
    }
    sums = {
        f"amount_sum_{name}": money.combine_cent_sums(
            rolling_sum("_cents", seconds), rolling_sum("_sub_cents", seconds)
        )
        for name, seconds in horizons.sums.items()
    }
    return counts | sums


def _additive_measures() -> dict[str, Column]:
    return {
        "_payments": F.lit(1),
        "_cents": money.cents(),
        "_sub_cents": money.sub_cents(),
    }


def velocity_in_one_window(rows: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Add velocity columns for users whose history fits in one task, using a single shuffle, sort and pass."""
    temp_columns = {"_second": F.unix_seconds("timestamp")} | _additive_measures()
    columns = _trailing_columns(
        Window.partitionBy("user_id").orderBy("_second"), horizons
    )
    # Repartition first; otherwise Spark computes the temporary columns early and shuffles them too.
    return (
        rows.repartition("user_id")
        .withColumns(temp_columns)
        .withColumns(columns)
        .drop(*temp_columns)
    )


def velocity_in_periods(rows: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Add velocity columns for users with arbitrarily large histories.

    Payments are aggregated per second and bucketed into periods of the longest horizon. Each period is processed
    with the previous one, so a window partition has at most two rows per second of that horizon, at any volume.
    """
    with_seconds = rows.withColumn("_second", F.unix_seconds("timestamp"))
    row_period = F.floor(F.col("_second") / horizons.longest)
    columns = _trailing_columns(
        Window.partitionBy("user_id", "period").orderBy("_second"), horizons
    )
    totals = [F.sum(value).alias(name) for name, value in _additive_measures().items()]

    def add_rolling_sums(per_second: DataFrame) -> DataFrame:
        replicated = per_second.withColumn(
            "period", F.explode(F.array(row_period, row_period + 1))
        )
        return (
            replicated.withColumns(columns)
            .filter(F.col("period") == row_period)
            .drop("period")
        )

    joined = with_step_results(
        with_seconds, ["user_id", "_second"], "transaction_id", totals, add_rolling_sums
    )
    return joined.select(*rows.columns, *columns)


def with_velocity(
    silver: DataFrame, horizons: Horizons = HORIZONS, users: HotKeys | None = None
) -> DataFrame:
    """Add the user's rolling payment count and total amount for each horizon."""
    return (users or find_hot_keys(silver, "user_id")).route(
        silver,
        usual=lambda rows: velocity_in_one_window(rows, horizons),
        hot=lambda rows: velocity_in_periods(rows, horizons),
    )


def velocity_counts(
    silver: DataFrame, horizons: Mapping[str, int] = HORIZONS.counts
) -> DataFrame:
    """Add only the `txn_count_` columns."""
    return with_velocity(silver, Horizons(counts=horizons, sums={}))


def velocity_sums(
    silver: DataFrame, horizons: Mapping[str, int] = HORIZONS.sums
) -> DataFrame:
    """Add only the `amount_sum_` columns."""
    return with_velocity(silver, Horizons(counts={}, sums=horizons))


@dataclass(frozen=True)
class Reach:
    """The time ranges, in epoch seconds, that must be scanned to recompute velocity after a set of changes."""

    spans: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, changes: DataFrame, horizons: Horizons = HORIZONS) -> "Reach":
        """Build ranges of one horizon around each change's `timestamp`, skipping only the `_MAX_GAPS` widest gaps."""
        second = F.unix_seconds("timestamp")
        lookback = horizons.longest
        periods = changes.groupBy(F.floor(second / lookback)).agg(
            F.min(second) - lookback, F.max(second) + lookback
        )
        spans = sorted((start, end) for _, start, end in periods.collect())
        gaps = [
            (prev_end, next_start)
            for (_, prev_end), (next_start, _) in pairwise(spans)
            if prev_end < next_start
        ]
        widest_gaps = sorted(
            heapq.nlargest(_MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = (
            [spans[0][0], *chain.from_iterable(widest_gaps), spans[-1][1]]
            if spans
            else []
        )
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    def covers_timestamp(self) -> Column:
        """Return a `timestamp` predicate that can be pushed down to skip row groups outside the ranges."""
        ranges = [
            [F.timestamp_seconds(F.lit(second)) for second in (start, end + 1)]
            for start, end in self.spans
        ]
        return any_of([F.col("timestamp").between(*bounds) for bounds in ranges])

    def covers_week(self) -> Column:
        """Return a partition pruning predicate for a table partitioned by `week`."""
        return any_of(
            [
                F.col("week").between(start // WEEK, end // WEEK)
                for start, end in self.spans
            ]
        )


def revised_velocity(
    payments: DataFrame, changes: DataFrame, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Recompute velocity for the payments whose windows may include one of the `changes` (`user_id`, `timestamp`).

    Changes are aggregated per user and period of the longest horizon, so payments between widely separated
    changes are not recomputed. `payments` only needs to contain the rows within the changes' `Reach`.
    """
    second = F.unix_seconds("timestamp")
    lookback = horizons.longest
    period = F.floor(second / lookback)
    spans = (
        changes.groupBy("user_id", period.alias("_period"))
        .agg(
            F.struct(
                F.min(second).alias("first"), (F.max(second) + lookback).alias("last")
            ).alias("span")
        )
        .withColumn("_period", F.expr("explode(sequence(_period - 1, _period + 1))"))
        .groupBy("user_id", "_period")
        .agg(F.collect_list("span").alias("_spans"))
    )

    def in_span(padding: int) -> Column:
        return F.exists(
            "_spans", lambda span: second.between(span["first"] - padding, span["last"])
        )

    users = find_hot_keys(payments, "user_id")
    joined = users.join(
        payments.withColumn("_period", period),
        spans,
        "transaction_id",
        "inner",
        ["_period"],
    )
    return (
        with_velocity(joined.filter(in_span(lookback)), horizons, users)
        .filter(in_span(0))
        .drop("_period", "_spans")
    )


def distinct_velocity(
    silver: DataFrame, columns: Mapping[str, str] = DISTINCT_COLUMNS, horizon: int = DAY
) -> DataFrame:
    """For each payment, compute the user's exact distinct count of each column over the trailing horizon.

    A value is active from each occurrence until one horizon later. These intervals become +1 and -1 events
    whose running sum is the distinct count, so no set of values is held in memory.
    """
    second = F.unix_seconds("timestamp").alias("second")
    occurrences = silver.select(
        "user_id",
        second,
        F.posexplode(F.array(*columns.values())).alias("kind", "value"),
    )
    # Occurrences in the same period are less than one horizon apart, so they merge into a single interval.
    intervals = (
        occurrences.filter(F.col("value").isNotNull())
        .groupBy("user_id", "kind", "value", F.floor(F.col("second") / horizon))
        .agg(
            F.min("second").alias("enters"),
            (F.max("second") + horizon + 1).alias("leaves"),
        )
    )
    previous_end = F.lag("leaves").over(
        Window.partitionBy("user_id", "kind", "value").orderBy("enters")
    )
    events = intervals.withColumn(
        "enters", F.greatest("enters", previous_end)
    ).selectExpr(
        "user_id", "kind", "stack(2, enters, 1, leaves, -1) AS (second, change)"
    )
    timeline = silver.select("transaction_id", "user_id", second).unionByName(
        events, allowMissingColumns=True
    )
    measures = {
        name: F.when(F.col("kind") == index, F.col("change"))
        for index, name in enumerate(columns)
    }
    counts = with_cumulative_sums(
        timeline,
        find_hot_keys(silver, "user_id"),
        "second",
        measures,
        include_present=True,
    )
    return counts.filter(F.col("change").isNull()).select(
        "transaction_id", "user_id", *columns
    )


def latest_user_features(silver: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Return each user's latest payment and velocity features as of the latest timestamp across all users."""
    second = F.unix_seconds("timestamp")
    with_age = silver.withColumn("age", silver.agg(F.max(second)).scalar() - second)
    latest = F.max(F.struct("timestamp", "transaction_id"))
    return with_age.groupBy("user_id").agg(
        latest["transaction_id"].alias("last_transaction_id"),
        latest["timestamp"].alias("last_timestamp"),
        *(
            F.count_if(F.col("age") <= limit).alias(f"txn_count_{name}")
            for name, limit in horizons.counts.items()
        ),
        *(
            money.sum_amount_where(f"age <= {limit}").alias(f"amount_sum_{name}")
            for name, limit in horizons.sums.items()
        ),
    )
