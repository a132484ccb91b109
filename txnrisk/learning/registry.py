"""Versioned storage for trained models, organized by tenant and model name."""

import json

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema
from txnrisk.learning.classifier import Classifier, prepare_features
from txnrisk.sources import files
from txnrisk.sources.commits import committed_names, mark_committed

EXAMPLE_ROWS = 5
OUTPUT_SCHEMA = schema.struct(probability=schema.DOUBLE, prediction=schema.INT)


def save_model(classifier: Classifier, path: str, examples_df: DataFrame) -> None:
    """Save a model to a new directory, with its signature and the first rows of `examples_df` as sample input."""
    classifier.model.save(f"{path}/model")
    input_schema = schema.struct(**dict.fromkeys(classifier.features, schema.DOUBLE))
    signature = {
        "inputs": input_schema.jsonValue()["fields"],
        "outputs": OUTPUT_SCHEMA.jsonValue()["fields"],
    }
    files.write_text(
        examples_df.sparkSession,
        f"{path}/signature.json",
        json.dumps(signature, indent=2),
    )
    sample_df = prepare_features(
        examples_df.orderBy("transaction_id").limit(EXAMPLE_ROWS), classifier.features
    )
    sample_df.select(*classifier.features).write.parquet(f"{path}/example")


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier using only its saved model and signature files."""
    input_fields = json.loads(files.read_text(spark, f"{path}/signature.json"))[
        "inputs"
    ]
    return Classifier(
        GBTClassificationModel.load(f"{path}/model"),
        tuple(field["name"] for field in input_fields),
    )


def load_tree_table(spark: SparkSession, path: str, model_id: int) -> DataFrame:
    """Load a saved model as one row per tree, the format used for serving, reason codes and streaming.

    MLlib's tree outputs sum to half the log-odds and its splits go left on equality, so node values are
    doubled and each threshold is raised to the next representable double.
    """
    weights_df = spark.read.parquet(f"{path}/model/treesMetadata").toDF(
        "treeID", "settings", "weight"
    )
    nodes_df = spark.read.parquet(f"{path}/model/data").join(weights_df, "treeID")
    threshold = F.coalesce(
        F.get("nodeData.split.leftCategoriesOrThreshold", 0), F.lit(0.0)
    )
    node_fields = {
        "split_feature": F.col("nodeData.split.featureIndex"),
        "split_value": F.java_method(
            F.lit("java.lang.Math"), F.lit("nextUp"), threshold
        ).cast("double"),
        "left_child": F.col("nodeData.leftChild"),
        "right_child": F.col("nodeData.rightChild"),
        "node_value": F.col("nodeData.prediction") * F.col("weight") * 2,
    }
    node = F.struct(
        "nodeData.id", *(expr.alias(name) for name, expr in node_fields.items())
    )
    return (
        nodes_df.select((F.col("treeID") + 1).alias("boost_round"), node.alias("node"))
        .groupBy("boost_round")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select(
            (F.lit(model_id << 32).cast("long") + F.col("boost_round")).alias(
                "tree_id"
            ),
            F.lit(model_id).cast("long").alias("model_id"),
            "boost_round",
            *(f"nodes.{name}" for name in node_fields),
        )
    )


class ModelRegistry:
    """Version registry for one tenant's model. A version is visible only after all of its files are written."""

    def __init__(self, spark: SparkSession, root: str, tenant: str, model_name: str):
        self.spark = spark
        self.path = f"{root}/models/{files.path_segment(tenant)}/{files.path_segment(model_name)}"

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return sorted(map(int, committed_names(self.spark, self.path)))

    def folder(self, version: int) -> str:
        """Return the storage path of a version."""
        return f"{self.path}/{version}"

    def register(self, classifier: Classifier, examples_df: DataFrame) -> int:
        """Save a model as the next version and return the version number."""
        existing_versions = [
            int(name)
            for name in files.children(self.spark, self.path)
            if name.isdigit()
        ]
        version = max(existing_versions, default=0) + 1
        save_model(classifier, self.folder(version), examples_df)
        mark_committed(self.spark, self.path, str(version))
        return version

    def load(self, version: int) -> Classifier:
        """Load a version as a classifier for scoring."""
        return load_model(self.spark, self._complete_folder(version))

    def trees(self, version: int) -> DataFrame:
        """Load a version as a tree table, using the version number as the model id."""
        return load_tree_table(self.spark, self._complete_folder(version), version)

    def _complete_folder(self, version: int) -> str:
        if version not in self.versions():
            raise LookupError(f"{self.path} has no version {version}")
        return self.folder(version)
