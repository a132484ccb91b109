"""Queries that train and validate the classifier on the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.learning import classifier, inspection, sampling, validation
from txnrisk.learning.classifier import Settings
from txnrisk.learning.forest import StoredModels
from txnrisk.learning.registry import ModelRegistry
from txnrisk.operators.point_in_time import point_in_time_gold
from txnrisk.plans import training
from txnrisk.plans.training import Run
from txnrisk.queries._shared import gold, materialize_gold, materialize_silver
from txnrisk.schema import FEATURES, LABEL
from txnrisk.sources.export import export_parquet, load_training_set
from txnrisk.sources.scratch import create_scratch_dir


def _exported_gold(spark: SparkSession, data_dir: str) -> str:
    export_dir = create_scratch_dir(spark, "export")
    export_parquet(gold(spark, data_dir), export_dir, files=None)
    return export_dir


def _new_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(
        spark, create_scratch_dir(spark, "registry"), Run.tenant, Run.model_name
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted, null-free training matrix from the exported features."""
    return classifier.training_matrix(
        load_training_set(spark, _exported_gold(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled transactions to a seeded 80/20 train/test split with exact sizes and equal fraud rates."""
    return sampling.stratified_split(
        materialize_silver(spark, data_dir, "transaction_id", LABEL)
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split sizes and training fraud rate without fitting a model."""
    return sampling.summarize_split(stratified_split(spark, data_dir))


def train_and_evaluate(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the training job and return the split sizes and test metrics stored with the model."""
    export_dir = _exported_gold(spark, data_dir)
    output_dir = create_scratch_dir(spark, "training")
    return training.train_and_evaluate(spark, export_dir, output_dir, Run(), settings)


def train_and_score(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit a model and return the probability and predicted class for every transaction, labelled or not."""
    features_df = materialize_gold(spark, data_dir).select(
        "transaction_id", *FEATURES, LABEL
    )
    fit_result = training.fit_on_split(features_df, settings)
    unlabelled_df = features_df.filter(F.col(LABEL).isNull()).withColumn(
        "split", F.lit(sampling.UNLABELLED)
    )
    scored_df = classifier.score_transactions(
        fit_result.classifier,
        unlabelled_df.unionByName(fit_result.split.drop("weight")),
    )
    return scored_df.drop(*FEATURES)


def top_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit a model and return its top ten features by importance."""
    ranking = classifier.top_features(
        training.fit_on_split(materialize_gold(spark, data_dir), settings).classifier
    )
    rows = [
        (rank, name, importance)
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]
    return spark.createDataFrame(
        rows, "importance_rank int, feature string, importance double"
    )


def training_curve(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit a model and return its training ROC AUC by number of trees."""
    fit_result = training.fit_on_split(materialize_gold(spark, data_dir), settings)
    registry = _new_registry(spark)
    trees_df = registry.trees(
        registry.register(fit_result.classifier, fit_result.side(sampling.TEST))
    )
    curve_df = inspection.evaluate_by_tree_count(
        fit_result.side(sampling.TRAIN), StoredModels(trees_df)
    )
    return curve_df.selectExpr(
        "n_trees", "scored_rows AS train_rows", "roc_auc AS train_auc"
    )


def model_save_and_reload(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return test set probabilities from a fitted model and from the same model reloaded from the registry."""
    fit_result = training.fit_on_split(materialize_gold(spark, data_dir), settings)
    registry = _new_registry(spark)
    scored_df = fit_result.side(sampling.TEST)
    reloaded_model = registry.load(registry.register(fit_result.classifier, scored_df))
    models = {
        "probability_fitted": fit_result.classifier,
        "probability_reloaded": reloaded_model,
    }
    for column, model in models.items():
        scored_df = classifier.score_transactions(model, scored_df).withColumnRenamed(
            "probability", column
        )
    return scored_df.select("transaction_id", LABEL, *models)


def hyperparameter_search(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare tree depths and fraud class weights using three-fold cross-validation on the training set."""
    features_df = materialize_gold(spark, data_dir).select(
        "transaction_id", *FEATURES, LABEL
    )
    split_df = sampling.stratified_split(features_df, settings.test_size, settings.seed)
    return validation.hyperparameter_search(
        split_df.filter(F.col("split") == sampling.TRAIN), settings=settings
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Score the latest 20% of transactions with a model trained without those rows or any future labels."""
    return validation.out_of_time_validation(
        point_in_time_gold(materialize_silver(spark, data_dir)), settings
    )


def monthly_retrain_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest retraining before each month, returning that month's metrics and quality gate result."""
    return validation.monthly_retrain_backtest(
        point_in_time_gold(materialize_silver(spark, data_dir)), settings
    )


def shuffled_label_check(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the quality gate result for a model trained on shuffled labels, as a negative control."""
    return validation.shuffled_label_check(materialize_gold(spark, data_dir), settings)
