"""Synthetic labelled transactions for tests that need a raw batch suitable for model training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.operators.cleaning import flag_foreign


@dataclass(frozen=True)
class PaymentProfile:
    """Field values sampled uniformly for one class of payment. Repeat a value to increase its weight."""

    categories: Sequence[str]
    countries: Sequence[str]
    hours: Sequence[int]


# Synthetic data profiles. Fraud is high-value, foreign and at night, so it is far easier to learn than real fraud.
LEGITIMATE_PROFILE = PaymentProfile(
    categories=(
        "grocery",
        "restaurant",
        "gas_station",
        "online_retail",
        "electronics",
        "travel",
        "pharmacy",
        "entertainment",
        "atm_withdrawal",
        "luxury_goods",
    ),
    countries=("US", "US", "US", "US", "US", "MX", "CA", "GB", "CN", "NG"),
    hours=range(6, 23),
)
FRAUD_PROFILE = PaymentProfile(
    categories=("luxury_goods", "electronics", "atm_withdrawal"),
    countries=("CN", "NG", "RU", "MX"),
    hours=(0, 1, 2, 3, 23),
)
DEVICES = ("mobile", "desktop", "tablet", "pos_terminal")
LOG_AMOUNT_MEAN, LOG_AMOUNT_DEVIATION = 4.0, 1.2
LEAST_FRAUD_AMOUNT = 500
GREATEST_FRAUD_AMOUNT = 5_000


def generate_transactions(
    spark: SparkSession,
    rows: int = 100_000,
    users: int = 1_000,
    merchants: int = 500,
    fraud_rate: float = 0.02,
    seed: int = 42,
    start_date: date = date(2026, 3, 1),
    n_days: int = 90,
) -> DataFrame:
    """Generate a batch of synthetic transactions with the twelve columns of the raw schema.

    Each random value is derived from a hash of the seed, row number and field name, so the output is
    deterministic regardless of partitioning or task retries.
    """

    def random_int(upper_bound: int, field: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{field}:{seed}"), "id"), upper_bound)

    def random_uniform(field: str) -> Column:
        return (random_int(2**52, field) + 0.5) / 2**52

    def random_choice(choices: Sequence, field: str) -> Column:
        return F.get(F.lit(list(choices)), random_int(len(choices), field).cast("int"))

    is_fraud = random_uniform("label") < fraud_rate

    def sample_from_profile(field: str) -> Column:
        fraudulent, legitimate = (
            random_choice(getattr(profile, field), field)
            for profile in (FRAUD_PROFILE, LEGITIMATE_PROFILE)
        )
        return F.when(is_fraud, fraudulent).otherwise(legitimate)

    standard_normal = F.sqrt(-2 * F.ln(random_uniform("radius"))) * F.cos(
        math.tau * random_uniform("angle")
    )
    fraud_amount = LEAST_FRAUD_AMOUNT + random_uniform("amount") * (
        GREATEST_FRAUD_AMOUNT - LEAST_FRAUD_AMOUNT
    )
    legitimate_amount = F.exp(LOG_AMOUNT_MEAN + standard_normal * LOG_AMOUNT_DEVIATION)
    transaction_date = F.date_add(
        F.lit(start_date), random_int(n_days, "day").cast("int")
    ).cast("string")
    time_parts = (
        sample_from_profile("hours"),
        random_int(60, "minute"),
        random_int(60, "second"),
    )
    columns = {
        "transaction_id": F.format_string("txn_%08d", "id"),
        "user_id": F.format_string("user_%05d", random_int(users, "user") + 1),
        "merchant_id": F.format_string(
            "merchant_%05d", random_int(merchants, "merchant") + 1
        ),
        "amount": F.round(
            F.when(is_fraud, fraud_amount).otherwise(legitimate_amount), 2
        ),
        "currency": F.lit("USD"),
        "timestamp": F.format_string(
            "%s %02d:%02d:%02d", transaction_date, *time_parts
        ),
        "merchant_category": sample_from_profile("categories"),
        "location_country": sample_from_profile("countries"),
        "device_type": random_choice(DEVICES, "device"),
        "ip_address": F.format_string(
            "192.168.%d.%d", random_int(256, "subnet"), random_int(256, "host")
        ),
        schema.LABEL: is_fraud.cast("int"),
    }
    return flag_foreign(spark.range(rows).withColumns(columns)).select(
        *schema.RAW.names
    )
