"""Boundary cases for the parsing and cleaning rules."""

import math

from pyspark.sql import functions as F

from tests.support import (
    DAY,
    timestamp_at,
    make_raw_row,
    create_df,
    collect_by_key,
    make_bronze_row,
    collect_records,
    values,
)
from txnrisk import schema
from txnrisk.operators import cleaning, ingest


def silver(spark, rows, **options):
    return collect_by_key(cleaning.build_silver(create_df(spark, rows), **options))


def test_amount_bounds_are_exclusive(spark):
    amounts = [0.0, 0.01, 500.0, 500.01, 9_999.99, 10_000.0, None, math.nan]
    valid_rows = silver(
        spark, [make_bronze_row(str(amount), amount=amount) for amount in amounts]
    )
    assert values(valid_rows, "is_high_value") == {
        "0.01": 0,
        "500.0": 0,
        "500.01": 1,
        "9999.99": 1,
    }


def test_time_features_use_utc_regardless_of_session_time_zone(strained):
    offsets = {
        "mon 0": 0,
        "mon 5": 6 * 3_600 - 0.001,
        "mon 6": 6 * 3_600,
        "sat 22": -DAY - 3_601,
        "sun 23": -3_600,
    }
    rows = [make_bronze_row(name, offset) for name, offset in offsets.items()]
    rows.append(
        make_bronze_row(
            "before 1970", timestamp=timestamp_at(-timestamp_at(0).timestamp() - 0.5)
        )
    )
    time_columns = ("hour_of_day", "day_of_week", "is_night", "is_weekend")
    assert {
        name: tuple(row[column] for column in time_columns)
        for name, row in silver(strained, rows).items()
    } == {
        "mon 0": (0, 2, 1, 0),
        "mon 5": (5, 2, 1, 0),
        "mon 6": (6, 2, 0, 0),
        "sat 22": (22, 7, 0, 1),
        "sun 23": (23, 1, 1, 1),
        "before 1970": (23, 4, 1, 0),
    }


def test_invalid_correction_drops_transaction(spark):
    corrections = [
        make_bronze_row("void", loaded=DAY, amount=0.0),
        make_bronze_row("fixed", loaded=DAY, amount=7.0),
    ]
    assert values(
        silver(
            spark, [make_bronze_row("void"), make_bronze_row("fixed"), *corrections]
        ),
        "amount",
    ) == {"fixed": 7.0}


def test_tie_break_makes_deduplication_independent_of_row_order(spark):
    rows = [make_bronze_row("twin", amount=1.0), make_bronze_row("twin", amount=2.0)]
    options = {"as_of": timestamp_at(0), "tie_break": ["amount"]}
    assert silver(spark, rows, **options) == silver(spark, rows[::-1], **options)


def test_cleaning_is_idempotent(spark, odd_dir):
    silver_df = cleaning.build_silver(
        spark.read.parquet(f"{odd_dir}/transactions_raw.parquet"), as_of=timestamp_at(0)
    )
    assert collect_by_key(
        cleaning.build_silver(silver_df, as_of=timestamp_at(0))
    ) == collect_by_key(silver_df)


def test_foreign_flag_uses_configured_home_country(spark):
    df = create_df(
        spark,
        [
            make_bronze_row(str(country), location_country=country)
            for country in ("DE", "US", None)
        ],
    )
    flags = {
        name: row["is_foreign"]
        for name, row in collect_by_key(cleaning.flag_foreign(df, home="DE")).items()
    }
    assert flags == {"DE": 0, "US": 1, "None": None}


def test_ingestion_enforces_schema_and_keeps_every_row(spark):
    rows = [
        make_raw_row("a"),
        make_raw_row("a"),
        make_raw_row("b", timestamp="0000-01-01 00:00:00"),
    ]
    amount_as_string = F.expr("if(transaction_id = 'a', '12.5', 'n/a')")
    raw_df = create_df(spark, rows, schema.RAW).withColumns(
        {"amount": amount_as_string, "note": F.lit(1)}
    )
    bronze_df = ingest.ingest_transactions(raw_df, "upload", as_of=timestamp_at(9))
    assert bronze_df.dtypes == create_df(spark, []).dtypes
    assert [
        tuple(row.values())
        for row in collect_records(
            bronze_df.select("amount", "timestamp", "ingestion_ts")
        )
    ] == [
        (12.5, timestamp_at(0), timestamp_at(9)),
        (12.5, timestamp_at(0), timestamp_at(9)),
        (None, None, timestamp_at(9)),
    ]


def test_non_standard_json_is_flagged_as_malformed(spark):
    # Synthetic malformed JSON lines.
    lines = [
        '{"amount":NaN}',
        '{"note":Infinity}',
        '{"amount":1,}',
        '{"amount":01}',
        "{amount:1}",
        '{"amount":1 /**/}',
    ]
    lines.append('{"amount":1},{"_end_of_document":"0"}]}')
    lines_df = create_df(
        spark, [{"line": line} for line in lines], schema.LANDING_LINES
    )
    parsed_rows = collect_records(ingest.parse_landing_lines(lines_df))
    assert {(row["status"], row["amount"]) for row in parsed_rows} == {
        (ingest.MALFORMED, None)
    }
