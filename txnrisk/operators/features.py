"""Silver to gold: compute the 25 model features for each transaction."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators.ingest import add_lineage_columns
from txnrisk.operators.profiles import (
    attach_merchant_profile,
    merchant_profile,
    user_profile,
)
from txnrisk.operators.skew import (
    HotKeys,
    find_hot_keys,
    fits_broadcast,
    hot_keys_from_profile,
)
from txnrisk.operators.velocity import velocity_in_one_window, velocity_in_periods
from txnrisk.sources.scratch import materialize_all

# Ordinal category codes by increasing risk. Saved models split on these; any other category, including grocery, is 0.
CATEGORY_CODES = {
    "gas_station": 1,
    "pharmacy": 2,
    "restaurant": 3,
    "online_retail": 4,
    "entertainment": 5,
    "travel": 6,
    "atm_withdrawal": 7,
    "electronics": 8,
    "luxury_goods": 9,
}

# Profile columns that default to 0 when there is too little history to compute them. Counts and means stay null.
ZERO_WHEN_UNKNOWN = (
    "user_std_amount",
    "user_foreign_txn_rate",
    "user_night_txn_rate",
    "user_prior_fraud_count",
    "merchant_fraud_rate",
)

SOURCE_COLUMNS = (
    *(name for name in schema.SILVER.names if name in schema.GOLD.names),
    "merchant_category",
)


def amount_ratio(rows: DataFrame) -> DataFrame:
    """Add the ratio of the amount to the user's mean, or 1 if the mean is null or not positive."""
    return rows.withColumn(
        "amount_vs_avg_ratio",
        F.expr("if(user_avg_amount > 0, amount / user_avg_amount, 1)"),
    )


def amount_zscore(rows: DataFrame) -> DataFrame:
    """Add the amount's per-user z-score, or 0 if the user's standard deviation is zero or null."""
    zscore = F.expr(
        "if(user_std_amount > 0, (amount - user_avg_amount) / user_std_amount, 0)"
    )
    return rows.withColumn("amount_zscore", zscore)


def fill_feature_defaults(rows: DataFrame) -> DataFrame:
    """Fill nulls with 0 in any `ZERO_WHEN_UNKNOWN` columns that are present."""
    return rows.fillna(0, [name for name in rows.columns if name in ZERO_WHEN_UNKNOWN])


def encode_category(
    rows: DataFrame, mapping: Mapping[str, int] = CATEGORY_CODES, default: int = 0
) -> DataFrame:
    """Add `merchant_category_enc` by exact match. The codes are fixed, never learned from the data."""
    codes = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    code = F.try_element_at(codes, F.col("merchant_category"))
    return rows.withColumn("merchant_category_enc", F.coalesce(code, F.lit(default)))


def select_features(rows: DataFrame) -> DataFrame:
    """Select the four identifiers, the 25 features and the label in schema order."""
    return rows.select(*schema.IDENTIFIERS, *schema.FEATURES, schema.LABEL)


def add_derived_features(rows: DataFrame) -> DataFrame:
    """Derive the remaining features for silver rows already enriched with velocity and both profiles."""
    for transform in (
        amount_ratio,
        amount_zscore,
        fill_feature_defaults,
        encode_category,
        select_features,
    ):
        rows = transform(rows)
    return rows


def with_user_history(
    silver: DataFrame, profiles: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Compute velocity features from `silver` and join the materialized user `profiles`.

    For non-skewed users, the window and the join share one shuffle. Hot users are few by construction
    and have one profile row each, so their profiles are broadcast.
    """
    return hot_users.route(
        silver,
        usual=lambda rows: velocity_in_one_window(rows).join(
            profiles, "user_id", "left"
        ),
        hot=lambda rows: velocity_in_periods(rows).join(
            F.broadcast(profiles.filter(hot_users.matches())), "user_id", "left"
        ),
    )


def build_gold(silver: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Build one feature row per cleaned transaction. `silver` is scanned several times and should be materialized.

    Each profile table is computed once, and the merchant table is broadcast if small enough. Profiles cover the full
    history, so `user_prior_fraud_count` and `merchant_fraud_rate` include the row's own label. Use
    `point_in_time_gold` to evaluate a model without this label leakage.
    """
    hot_users = find_hot_keys(silver, "user_id")
    user_profiles, merchant_profiles = materialize_all(
        [user_profile(silver, users=hot_users), merchant_profile(silver)], "profiles"
    )
    if fits_broadcast(merchant_profiles, "merchant_id"):
        merchant_profiles = F.broadcast(merchant_profiles)
        hot_merchants = HotKeys("merchant_id")
    else:
        hot_merchants = hot_keys_from_profile(
            merchant_profiles, "merchant_id", "merchant_txn_count"
        )
    rows = with_user_history(silver.select(*SOURCE_COLUMNS), user_profiles, hot_users)
    return add_lineage_columns(
        add_derived_features(
            attach_merchant_profile(rows, merchant_profiles, hot_merchants)
        ),
        "gold",
        as_of=as_of,
    )
