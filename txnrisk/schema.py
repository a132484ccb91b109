"""Schemas for every table the library reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and named columns. A repeated name keeps its first position and takes its last type."""
    column_types = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


LABEL = "is_fraud"

RAW = struct(
    transaction_id=STRING,
    user_id=STRING,
    merchant_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    timestamp=STRING,
    merchant_category=STRING,
    location_country=STRING,
    is_foreign=INT,
    device_type=STRING,
    ip_address=STRING,
    is_fraud=INT,
)
PAYMENT = struct(RAW, timestamp=TIMESTAMP)
BRONZE = struct(PAYMENT, ingestion_ts=TIMESTAMP, ingestion_source=STRING)
SILVER = struct(
    PAYMENT,
    ingestion_ts=TIMESTAMP,
    hour_of_day=INT,
    day_of_week=INT,
    is_weekend=INT,
    is_night=INT,
    is_high_value=INT,
    silver_ts=TIMESTAMP,
)

VELOCITY = struct(
    txn_count_1h=LONG,
    txn_count_24h=LONG,
    txn_count_7d=LONG,
    amount_sum_1h=DOUBLE,
    amount_sum_24h=DOUBLE,
)
USER_PROFILE = struct(
    user_id=STRING,
    user_txn_count=LONG,
    user_avg_amount=DOUBLE,
    user_std_amount=DOUBLE,
    user_max_amount=DOUBLE,
    user_unique_merchants=LONG,
    user_foreign_txn_rate=DOUBLE,
    user_night_txn_rate=DOUBLE,
    user_prior_fraud_count=LONG,
)
MERCHANT_PROFILE = struct(
    merchant_id=STRING,
    merchant_txn_count=LONG,
    merchant_avg_amount=DOUBLE,
    merchant_fraud_rate=DOUBLE,
)

# Model input features. Stored models and endpoint payloads reference them by position, so the order is fixed.
FEATURES = (
    "amount",
    "is_foreign",
    "is_night",
    "is_weekend",
    "is_high_value",
    "hour_of_day",
    "day_of_week",
    "merchant_category_enc",
    "amount_vs_avg_ratio",
    "amount_zscore",
    "txn_count_1h",
    "txn_count_24h",
    "txn_count_7d",
    "amount_sum_1h",
    "amount_sum_24h",
    "user_txn_count",
    "user_avg_amount",
    "user_std_amount",
    "user_unique_merchants",
    "user_foreign_txn_rate",
    "user_night_txn_rate",
    "user_prior_fraud_count",
    "merchant_txn_count",
    "merchant_avg_amount",
    "merchant_fraud_rate",
)
USER_FEATURES = tuple(name for name in FEATURES if name in USER_PROFILE.names)
MERCHANT_FEATURES = tuple(name for name in FEATURES if name in MERCHANT_PROFILE.names)
LABEL_DERIVED_FEATURES = ("user_prior_fraud_count", "merchant_fraud_rate")

IDENTIFIERS = ("transaction_id", "user_id", "merchant_id", "timestamp")
_GOLD_ONLY_FIELDS = struct(
    merchant_category_enc=INT,
    amount_vs_avg_ratio=DOUBLE,
    amount_zscore=DOUBLE,
    gold_ts=TIMESTAMP,
)
GOLD = select_fields(
    struct(SILVER, VELOCITY, USER_PROFILE, MERCHANT_PROFILE, _GOLD_ONLY_FIELDS),
    *IDENTIFIERS,
    *FEATURES,
    LABEL,
    "gold_ts"
)

SCORES = ("roc_auc", "f1", "precision", "recall")
CONFUSION = ("true_negatives", "false_positives", "false_negatives", "true_positives")
METRICS = struct(**dict.fromkeys(SCORES, DOUBLE), **dict.fromkeys(CONFUSION, LONG))

LANDING_LINES = struct(line_id=LONG, file_name=STRING, line=STRING)
HOLDOUT_SCORES = struct(
    transaction_id=STRING, run_id=STRING, score=DOUBLE, is_fraud=INT
)
ENDPOINT_REQUESTS = struct(
    request_id=LONG, received_at=TIMESTAMP, model_id=LONG, payload=STRING
)
MODEL_TREES = struct(
    tree_id=LONG,
    model_id=LONG,
    boost_round=INT,
    split_feature=ArrayType(INT),
    split_value=ArrayType(DOUBLE),
    left_child=ArrayType(INT),
    right_child=ArrayType(INT),
    node_value=ArrayType(DOUBLE),
)
RUN = struct(run_id=STRING, tenant=STRING, model_name=STRING, started_at=TIMESTAMP)
TRAINING_RUNS = struct(
    RUN, max_depth=INT, n_estimators=INT, learning_rate=DOUBLE, scale_pos_weight=DOUBLE
)
METRIC_FILES = struct(object_key=STRING, body=STRING, written_at=TIMESTAMP)
