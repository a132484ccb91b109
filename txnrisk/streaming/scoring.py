"""Streaming payment scoring: analytical scores that are updated by late data, and operational alerts that are final."""

import json
from dataclasses import asdict, dataclass, replace
from statistics import median_low

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.functions.frames import prefilter_by_keys
from txnrisk.learning.forest import Models
from txnrisk.learning.scoring import score_with_latest_model
from txnrisk.operators.arrivals import (
    ARRIVAL_SCHEMA,
    History,
    arrival_features,
    recompute_affected_features,
    filter_new_payments,
)
from txnrisk.operators.velocity import HORIZONS, Reach
from txnrisk.schema import BOOLEAN, DOUBLE, INT, LONG, STRING, select_fields, struct
from txnrisk.sources import files
from txnrisk.sources.commits import AppendTable, MergeTable
from txnrisk.streaming.job import StreamJob

ALERT = "alert"
CLEARED = "cleared"
TOO_LATE = "too_late"
ALLOWED_LATENESS = 3 * utc.DAY
MIN_DISTINCT_USERS = 20

_PREDICTION = struct(model_id=LONG, probability=DOUBLE, prediction=INT)
_SCORED_FEATURES = select_fields(
    schema.GOLD, "transaction_id", "user_id", "txn_count_1h", "txn_count_24h"
)
_PAYMENT = select_fields(
    schema.GOLD, "transaction_id", "user_id", "timestamp", "amount"
)
_DECISION_FEATURES = struct(_PAYMENT, _SCORED_FEATURES)
_DECISION = struct(
    _DECISION_FEATURES,
    model_id=LONG,
    probability=DOUBLE,
    status=STRING,
    future_dated=BOOLEAN,
)


class _FeedStream(StreamJob):
    """Base class for scoring raw payments against a static history, using the latest model for each micro-batch."""

    source_columns = schema.RAW

    def __init__(
        self, spark: SparkSession, root: str, silver: DataFrame, models: Models
    ):
        super().__init__(spark, root)
        self.history = History.of(silver).stored_for_lookups()
        self.models = models

    def _unseen(self, df: DataFrame, processed: MergeTable) -> DataFrame:
        return filter_new_payments(df, self.history.payments).join(
            processed.lookup(df), "transaction_id", "left_anti"
        )


class FeedScoreStream(_FeedStream):
    """Scores each new payment, and rescores existing ones when a late payment falls within their feature windows."""

    def __init__(
        self, spark: SparkSession, root: str, silver: DataFrame, models: Models
    ):
        super().__init__(spark, root, silver, models)
        keys = ["transaction_id", "week"]
        self.payments = MergeTable(
            spark,
            f"{root}/payments",
            struct(ARRIVAL_SCHEMA, week=INT),
            keys,
            partition_by=["week"],
        )
        self.scores = MergeTable(
            spark,
            f"{root}/scores",
            struct(_SCORED_FEATURES, _PREDICTION),
            ["transaction_id"],
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        new_df = self._unseen(batch_df, self.payments)
        self.payments.merge(
            new_df.withColumn("week", utc.week_number("timestamp")), label
        )
        changes_df = self.payments.changes(label)
        bounds = Reach.of(changes_df)
        context_df = self.payments.read(bounds.covers_week()).filter(
            bounds.covers_timestamp()
        )
        features_df = recompute_affected_features(
            prefilter_by_keys(context_df, changes_df, ["user_id"]),
            changes_df,
            bounds,
            self.history,
        )
        self.scores.merge(
            score_with_latest_model(
                features_df, self.models.current(), *_SCORED_FEATURES.names
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.scores.read()


@dataclass(frozen=True)
class WatermarkState:
    """The alert stream's state, with all times in epoch seconds.

    Payments before `watermark` are too late, and those after `horizon` are future-dated. `open_batches` maps each
    batch still needed by feature windows to its latest event time. `witnesses` maps the few users seen since
    stream time last advanced to their event times.
    """

    watermark: int | None
    horizon: int | None
    open_batches: dict[str, int]
    witnesses: dict[str, int]


class ArrivalAlertStream(_FeedStream):
    """Makes one final alert decision per payment, using the features available when it arrives.

    Stream time is the median of per-user event times across at least `min_witnesses` distinct users, so a single
    skewed clock or high-volume account cannot advance it. Processing time is not used. Payments more than
    `allowed_lateness` seconds behind stream time are recorded unscored, whereas Spark's built-in watermark would
    silently drop them. Payments that far ahead are scored and flagged as future-dated. A batch is no longer read
    once the watermark is a week past it, which bounds the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver: DataFrame,
        models: Models,
        allowed_lateness: int = ALLOWED_LATENESS,
        min_witnesses: int = MIN_DISTINCT_USERS,
    ):
        super().__init__(spark, root, silver, models)
        self.allowed_lateness = allowed_lateness
        self.min_witnesses = min_witnesses
        self.arrivals = AppendTable(
            spark, f"{root}/arrivals", struct(ARRIVAL_SCHEMA, too_late=BOOLEAN)
        )
        self.decisions = MergeTable(
            spark, f"{root}/decisions", _DECISION, ["transaction_id"]
        )
        self._history_end = silver.agg(
            F.unix_seconds(F.max(F.least("timestamp", "ingestion_ts")))
        ).first()[0]

    def progress(self) -> WatermarkState:
        """Return the state after the last committed batch. Stream time starts at the end of the history."""
        if label := self.decisions.last_label():
            return WatermarkState(
                **json.loads(
                    files.read_text(self.spark, f"{self.root}/progress/{label}.json")
                )
            )
        if self._history_end is None:
            return WatermarkState(None, None, {}, {})
        return WatermarkState(
            self._history_end - self.allowed_lateness,
            self._history_end + self.allowed_lateness,
            {},
            {},
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        if self.decisions.has(label):
            return
        state = self.progress()
        event_time = F.unix_seconds("timestamp")
        new_df = self._unseen(batch_df, self.decisions)
        self.arrivals.append(
            new_df.withColumn(
                "too_late", (event_time < state.watermark).eqNullSafe(True)
            ),
            label,
        )
        on_time_df = self._on_time([label])
        next_state = self._advance(state, on_time_df, label)
        files.write_text(
            self.spark,
            f"{self.root}/progress/{label}.json",
            json.dumps(asdict(next_state)),
        )
        features_df = arrival_features(
            on_time_df, self.history, self._on_time(list(state.open_batches))
        )
        scored_df = score_with_latest_model(
            features_df, self.models.current(), *_DECISION_FEATURES.names
        )
        late_df = self.arrivals.read([label]).filter("too_late").select(*_PAYMENT.names)
        status = (
            F.when(F.col("prediction") == 1, ALERT)
            .when(F.col("prediction") == 0, CLEARED)
            .otherwise(TOO_LATE)
        )
        decision_cols = {
            "status": status,
            "future_dated": (event_time > next_state.horizon).eqNullSafe(True),
        }
        self.decisions.merge(
            scored_df.unionByName(late_df, allowMissingColumns=True).withColumns(
                decision_cols
            ),
            label,
        )

    def result(self) -> DataFrame:
        """Return one row per new payment, with `status` 'alert', 'cleared' or 'too_late' (unscored)."""
        return self.decisions.read()

    def _on_time(self, labels: list[str]) -> DataFrame:
        return self.arrivals.read(labels).filter("NOT too_late").drop("too_late")

    def _advance(
        self, state: WatermarkState, on_time_df: DataFrame, label: str
    ) -> WatermarkState:
        event_time = F.unix_seconds("timestamp")
        by_user = on_time_df.groupBy("user_id")
        by_user = by_user.agg(
            F.percentile_approx(event_time, 0.5, 100).alias("clock"),
            F.max(event_time).alias("newest"),
        )
        agg_exprs = (
            F.count("*"),
            F.percentile_approx("clock", [0.25, 0.5]),
            F.max("newest"),
        )
        user_count, quantiles, max_event_time = by_user.agg(*agg_exprs).first()
        batches = state.open_batches | ({label: max_event_time} if user_count else {})
        if user_count < self.min_witnesses:
            user_event_times = state.witnesses | dict(
                by_user.select("user_id", "clock").collect()
            )
            if len(user_event_times) < self.min_witnesses:
                return replace(state, open_batches=batches, witnesses=user_event_times)
            quantiles = [median_low(user_event_times.values())] * 2
        # Estimate the end of a long batch as its median plus twice the gap from the first quartile to the median.
        # The minimum event time is unreliable because it may be weeks late.
        q1, median = quantiles
        watermark, horizon = (
            median - self.allowed_lateness,
            median + 2 * (median - q1) + self.allowed_lateness,
        )
        if state.watermark is not None:
            watermark, horizon = max(watermark, state.watermark), max(
                horizon, state.horizon
            )
        # Cap event times at the horizon so a future-dated payment cannot delay its batch's eviction.
        retained = {
            name: min(max_ts, horizon)
            for name, max_ts in batches.items()
            if max_ts >= watermark - HORIZONS.longest
        }
        return WatermarkState(watermark, horizon, retained, {})
