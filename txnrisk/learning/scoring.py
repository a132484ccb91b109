"""Scoring transactions and endpoint requests with stored models."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import utc
from txnrisk.learning.forest import Forest, StoredModels
from txnrisk.learning.metrics import is_flagged
from txnrisk.operators.feature_checks import feature_array
from txnrisk.schema import FEATURES

OK = "ok"
UNKNOWN_MODEL = "unknown_model"
BAD_PAYLOAD = "bad_payload"

_FIELD_PATTERN = r"(?:NaN|-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)?"
_PAYLOAD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FEATURES) - 1}}}\z"


def margins(forest: Forest, matrix: np.ndarray) -> np.ndarray:
    """Return the log-odds of fraud for each row."""
    return sum(forest.outputs(matrix))


def predict(df: DataFrame, models: StoredModels) -> DataFrame:
    """Score each row with the model for its `model_id`, replacing `features` with `probability` and `prediction`."""
    return (
        models.evaluate(df, margins)
        .withColumn("probability", 1 / (1 + F.exp(-F.col("outputs")[0])))
        .withColumn("prediction", is_flagged("probability").cast("int"))
        .drop("outputs")
    )


def score_with_latest_model(
    gold_df: DataFrame, models: StoredModels, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols` for each feature row, plus the latest model's id, probability and prediction."""
    model_id = F.lit(models.newest_id).cast("long").alias("model_id")
    return predict(
        gold_df.select(*passthrough_cols, model_id, feature_array().alias("features")),
        models,
    )


def parse_payloads(requests_df: DataFrame) -> DataFrame:
    """Replace `payload` with `features`, which is null unless the payload has exactly one finite number per feature.

    Empty fields and `NaN` are treated as missing and imputed with 0, as in training.
    """
    parsed_values = F.expr(
        "transform(split(payload, ','), field -> if(field IN ('', 'NaN'), 0D, double(field)))"
    )
    all_finite = F.expr("forall(features, number -> abs(number) < double('infinity'))")
    return (
        requests_df.withColumn(
            "features", F.when(F.col("payload").rlike(_PAYLOAD_PATTERN), parsed_values)
        )
        .withColumn("features", F.when(all_finite, F.col("features")))
        .drop("payload")
    )


def score_requests(requests_df: DataFrame, models: StoredModels) -> DataFrame:
    """Validate each request, replacing `payload` with a `status` and, if that is 'ok', the model's prediction."""
    status = (
        F.when(
            ~F.coalesce(F.col("model_id").isin(*models.tree_counts), F.lit(False)),
            UNKNOWN_MODEL,
        )
        .when(F.col("features").isNull(), BAD_PAYLOAD)
        .otherwise(OK)
    )
    validated_df = parse_payloads(requests_df).withColumn("status", status)
    return predict(
        validated_df.withColumn(
            "features", F.when(F.col("status") == OK, F.col("features"))
        ),
        models,
    )


def build_daily_review_queue(
    gold_df: DataFrame, models: StoredModels, top_n: int = 50
) -> DataFrame:
    """Return each day's `top_n` riskiest transactions under the latest model. Tasks emit only their local top N."""
    rank_window = Window.partitionBy("txn_date").orderBy(
        F.desc("probability"), "transaction_id"
    )
    txn_cols = ("transaction_id", "user_id", "amount")
    return (
        score_with_latest_model(
            gold_df.withColumn("txn_date", utc.date("timestamp")),
            models,
            "txn_date",
            *txn_cols,
        )
        .select(
            "txn_date",
            F.row_number().over(rank_window).alias("queue_rank"),
            *txn_cols,
            "probability",
        )
        .filter(F.col("queue_rank") <= top_n)
    )
