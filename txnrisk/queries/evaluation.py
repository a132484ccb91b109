"""Evaluate training runs on their holdout predictions and stored metrics, and deploy those that pass the quality gate."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.learning import calibration, gate, metrics, run_reports
from txnrisk.plans import deployment, training
from txnrisk.queries._shared import silver
from txnrisk.sources.inputs import read_input
from txnrisk.sources.scratch import create_scratch_dir

_RUN_KEYS = ("run_id",)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_scores(read_input(spark, data_dir, "holdout_scores"))


def _read_runs_and_metric_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "training_runs"), read_input(
        spark, data_dir, "metric_files"
    )


def _gate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployment.gate_runs(
        *_read_runs_and_metric_files(spark, data_dir),
        create_scratch_dir(spark, "verdicts")
    )


def publish_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scored run's eight metrics as JSON and return the stored records."""
    runs = read_input(spark, data_dir, "training_runs")
    root = create_scratch_dir(spark, "metrics")
    return training.publish_run_metrics(_read_predictions(spark, data_dir), runs, root)


def read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eight metrics from each training run's metrics file. AUC defaults to 0 for runs without metrics."""
    return gate.read_run_metrics(*_read_runs_and_metric_files(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's model can be deployed. Runs with missing or unreadable metrics fail the gate."""
    return _gate_results(spark, data_dir).drop("started_at", "readable")


def deploy_passed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate all runs, deploy the latest passing run for each tenant and model, and return the serving table."""
    serving_table = deployment.ServingTable(spark, create_scratch_dir(spark, "serving"))
    serving_table.deploy(_gate_results(spark, data_dir))
    return serving_table.read()


def run_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's settings and stored metrics, ranked within its tenant and model."""
    return gate.get_run_metrics_history(*_read_runs_and_metric_files(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact, unrounded ROC AUC and its class counts."""
    return metrics.roc_auc(_read_predictions(spark, data_dir), _RUN_KEYS)


def roc_auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC with a 95% confidence interval, and whether its gate result is statistically significant."""
    return gate.with_gate_forecast(
        metrics.roc_auc_confidence(_read_predictions(spark, data_dir), _RUN_KEYS)
    )


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, precision, recall and F1 without ranking the scores."""
    return metrics.binary_metrics(_read_predictions(spark, data_dir), _RUN_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return metrics.classification_report(_read_predictions(spark, data_dir), _RUN_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC curve, with one point per distinct score."""
    return metrics.roc_curve(_read_predictions(spark, data_dir), _RUN_KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at thresholds in steps of 0.01, and flag the best F1."""
    return metrics.threshold_sweep(_read_predictions(spark, data_dir), _RUN_KEYS)


def precision_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision and its recall at a 1% false positive rate; both suit imbalanced classes."""
    return metrics.precision_recall_summary(
        _read_predictions(spark, data_dir), _RUN_KEYS
    )


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's reliability curve: predicted versus observed fraud rate in ten score bins."""
    return metrics.reliability_curve(_read_predictions(spark, data_dir), _RUN_KEYS)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from scores to calibrated fraud probabilities for each run."""
    return calibration.calibrate_scores(_read_predictions(spark, data_dir), _RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC from a compact sketch, with guaranteed bounds and the gate result they imply."""
    return gate.with_gate_forecast(
        metrics.approx_roc_auc(_read_predictions(spark, data_dir), _RUN_KEYS)
    )


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by merchant category, with detected fraud, missed fraud and false positive amounts."""
    return run_reports.compute_metrics_by_category(
        _read_predictions(spark, data_dir), silver(spark, data_dir)
    )


def cost_optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that minimizes each run's total cost, given a review cost per flagged payment."""
    return run_reports.find_cost_optimal_threshold(
        _read_predictions(spark, data_dir), silver(spark, data_dir)
    )


def challenger_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with its predecessor on the transactions that both scored."""
    runs = read_input(spark, data_dir, "training_runs")
    return run_reports.compare_challenger_runs(_read_predictions(spark, data_dir), runs)
