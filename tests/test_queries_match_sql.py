"""Tests that queries expressible in plain SQL match their DuckDB reference results.

Each query runs twice: on realistic data in a default session, and on edge cases in a session configured
to force the code paths for hot keys and large tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_reference_sql, collect_records
from txnrisk.queries import (
    audits,
    evaluation,
    features,
    investigation,
    layers,
    serving,
    streams,
    training,
)

QUERIES = [
    layers.bronze_ingest,
    layers.bronze_ingest_json_files,
    layers.silver_clean,
    layers.gold_features,
    layers.export_training_set,
    layers.daily_refresh_with_restart,
    layers.bronze_append_delivery,
    layers.silver_upsert,
    layers.user_profile_merge,
    layers.gold_incremental_refresh,
    audits.table_counts,
    audits.dedup_transactions,
    audits.label_distribution,
    audits.raw_quality_profile,
    audits.null_audit,
    audits.segment_summary,
    audits.foreign_flag_audit,
    audits.cleaning_rejects,
    audits.redelivery_conflicts,
    audits.daily_load_profile,
    audits.label_maturity,
    features.user_profile,
    features.merchant_profile,
    features.user_velocity,
    features.user_distinct_velocity,
    features.latest_user_features,
    features.point_in_time_user_features,
    features.point_in_time_merchant_features,
    features.merchant_profile_backfill,
    features.feed_features_from_history,
    features.feature_summary,
    features.feature_profile,
    features.feature_drift,
    features.feature_correlation,
    features.feature_auc_screen,
    investigation.amount_outliers,
    investigation.robust_user_baseline,
    investigation.shared_ip_rings,
    investigation.risk_propagation,
    training.training_matrix,
    training.split_summary,
    evaluation.publish_run_metrics,
    evaluation.read_run_metrics,
    evaluation.quality_gate,
    evaluation.deploy_passed_models,
    evaluation.run_metrics_history,
    evaluation.roc_auc,
    evaluation.roc_auc_confidence,
    evaluation.binary_metrics,
    evaluation.classification_report,
    evaluation.roc_curve,
    evaluation.threshold_sweep,
    evaluation.precision_recall_summary,
    evaluation.score_reliability,
    evaluation.metrics_by_category,
    evaluation.cost_optimal_threshold,
    evaluation.challenger_comparison,
    serving.batch_score_transactions,
    serving.score_endpoint_requests,
    serving.daily_review_queue,
    serving.score_reason_codes,
    serving.stored_model_auc_by_round,
    serving.stored_model_weekly_quality,
    serving.fraud_episode_detection,
    serving.serving_feature_skew,
    streams.stream_bronze_ingest,
    streams.stream_silver_upsert,
    streams.stream_user_velocity,
    streams.stream_merchant_profile,
    streams.stream_hourly_quality,
    streams.stream_endpoint_monitor,
    streams.stream_score_feed,
]
BATCH_EQUIVALENTS = {
    streams.stream_silver_upsert: layers.silver_clean,
    streams.stream_user_velocity: features.user_velocity,
}
RUN_DEPENDENT_COLUMNS = {"ingestion_ts", "silver_ts", "gold_ts", "file_count"}


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, sample_dir, odd_dir):
    """Yield futures for the Spark and DuckDB results of the selected test cases.

    Cases run concurrently because small jobs spend most of their time waiting.
    """
    setups = {"sample": (spark, sample_dir), "odd": (strained, odd_dir)}

    def run_case(query, tables):
        session, data_dir = setups[tables]
        return query(session, data_dir).toArrow(), run_reference_sql(
            data_dir, BATCH_EQUIVALENTS.get(query, query).__name__
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query",
    [
        audits.raw_quality_profile,
        audits.null_audit,
        features.feature_correlation,
        serving.serving_feature_skew,
    ],
    ids=lambda query: query.__name__,
)
def test_fixed_shape_reports_match_reference_sql_on_empty_tables(
    spark, tmp_path, query
):
    data_dir = write_tables(tmp_path)
    assert_same_rows(
        collect_records(query(spark, data_dir)),
        run_reference_sql(data_dir, query.__name__).to_pylist(),
    )
