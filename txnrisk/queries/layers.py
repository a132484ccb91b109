"""Full and incremental builds of the bronze, silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema
from txnrisk.learning.classifier import Settings
from txnrisk.operators.quality import source_profile
from txnrisk.plans import daily, incremental, landing, layers
from txnrisk.plans.reports import read_run_reports
from txnrisk.plans.training import Run
from txnrisk.queries._shared import FEED_TABLE, HISTORY_TABLE, gold, silver
from txnrisk.sources.commits import AppendTable
from txnrisk.sources.inputs import input_path, read_input
from txnrisk.sources.layers import BRONZE, GOLD, SILVER, Lakehouse
from txnrisk.sources.scratch import create_scratch_dir

_IMMEDIATE_RETRY = daily.Retry(delay=0)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the unfiltered delivery into bronze with lineage columns and return the table."""
    with Lakehouse.temporary(spark) as lakehouse:
        layers.build_bronze(
            lakehouse, read_input(spark, data_dir, FEED_TABLE), FEED_TABLE
        )
        return lakehouse.read(BRONZE)


def bronze_ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each landing-file line: loaded into bronze, or quarantined with a reason."""
    loader = landing.LandingLoader(spark, create_scratch_dir(spark, "landing"))
    loader.load(read_input(spark, data_dir, "feed_lines"), "feed_lines")
    return loader.outcomes()


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the history, keeping each transaction's latest version if it is valid."""
    with Lakehouse.temporary(spark) as lakehouse:
        lakehouse.attach(BRONZE, input_path(data_dir, HISTORY_TABLE))
        layers.refresh_silver(lakehouse)
        return lakehouse.read(SILVER)


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the history, with 25 model features per clean transaction."""
    with Lakehouse.temporary(spark) as lakehouse:
        lakehouse.replace(SILVER, silver(spark, data_dir))
        layers.refresh_gold(lakehouse)
        return lakehouse.read(GOLD)


def export_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold to the training directory and return a report of its contents."""
    with Lakehouse.temporary(spark) as lakehouse:
        lakehouse.replace(GOLD, gold(spark, data_dir))
        layers.export_gold(lakehouse)
        return layers.export_report(spark, lakehouse.export_folder)


def _run_daily(
    spark: SparkSession, data_dir: str, run: Run, settings: Settings
) -> tuple[DataFrame, str]:
    with Lakehouse.temporary(spark) as lakehouse:
        options = {"retry": _IMMEDIATE_RETRY, "schema_prefix": lakehouse.prefix}
        return (
            daily.run_pipeline(
                spark,
                input_path(data_dir, FEED_TABLE),
                lakehouse.root,
                run,
                settings,
                **options
            ),
            lakehouse.root,
        )


def daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the daily job on the delivery, from ingestion to the quality gate and scoring, and return its outcome."""
    outcome_df, _ = _run_daily(spark, data_dir, Run(), settings)
    return outcome_df


def daily_run_reports(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the daily job on the delivery and return all metrics from the five reports stored under its run ID."""
    run = Run()
    _, root = _run_daily(spark, data_dir, run, settings)
    return read_run_reports(spark, root, run.run_id)


def daily_refresh_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after silver, resume it, and report on its four outputs."""
    delivery_df = read_input(spark, data_dir, FEED_TABLE)
    run_id = Run().run_id
    with Lakehouse.temporary(spark) as lakehouse:
        daily.refresh_layers(
            lakehouse,
            delivery_df,
            FEED_TABLE,
            run_id,
            retry=_IMMEDIATE_RETRY,
            stop_after=SILVER.name,
        )
        return daily.refresh_report(
            lakehouse,
            daily.refresh_layers(
                lakehouse, delivery_df, FEED_TABLE, run_id, retry=_IMMEDIATE_RETRY
            ),
        )


def bronze_append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, submit the same delivery twice, and profile bronze by source."""
    bronze_table = AppendTable(
        spark, create_scratch_dir(spark, "bronze"), schema.BRONZE
    )
    bronze_table.append(read_input(spark, data_dir, HISTORY_TABLE), HISTORY_TABLE)
    for _ in range(2):
        landing.append_delivery(
            bronze_table,
            read_input(spark, data_dir, FEED_TABLE),
            FEED_TABLE,
            delivery_id=FEED_TABLE,
        )
    return source_profile(bronze_table.read())


def _tables_with_history(
    spark: SparkSession, data_dir: str
) -> incremental.CurrentTables:
    tables = incremental.CurrentTables(spark, create_scratch_dir(spark, "tables"))
    tables.silver.replace(silver(spark, data_dir), HISTORY_TABLE)
    return tables


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery's new, corrected and voided payments into silver and return the stored table."""
    tables = _tables_with_history(spark, data_dir)
    incremental.merge_delivery(
        tables.silver, read_input(spark, data_dir, FEED_TABLE), FEED_TABLE
    )
    return tables.silver.read()


def user_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored user profiles after merging the delivery, including corrections."""
    tables = _tables_with_history(spark, data_dir)
    tables.rebuild_user_profiles(HISTORY_TABLE)
    incremental.merge_delivery(
        tables.silver, read_input(spark, data_dir, FEED_TABLE), FEED_TABLE
    )
    tables.update_user_profiles(FEED_TABLE)
    return tables.user_profiles.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update every gold row affected by the delivery and return the stored table."""
    tables = _tables_with_history(spark, data_dir)
    tables.rebuild_gold(HISTORY_TABLE)
    incremental.merge_delivery(
        tables.silver, read_input(spark, data_dir, FEED_TABLE), FEED_TABLE
    )
    tables.update_gold(FEED_TABLE)
    return tables.gold.read()
