"""Bronze, silver and gold layers as catalog schemas, each with one table that is overwritten atomically.

Each table is exposed as a catalog view over its latest committed version. Altering the view swaps data and schema
in a single catalog operation, so readers see either the old or the new version in full, even if a write fails.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files
from txnrisk.sources.commits import VersionedTable
from txnrisk.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Layer:
    """A catalog schema and the table it holds."""

    name: str
    table: str


BRONZE = Layer("bronze", "transactions_raw")
SILVER = Layer("silver", "transactions_clean")
GOLD = Layer("gold", "fraud_features")
LAYERS = (BRONZE, SILVER, GOLD)


def create_layers(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Create the layer schemas under `root` if they do not exist, and return all three schema names."""
    location = files.qualify_path(spark, root).replace("\\", "\\\\").replace("'", "\\'")
    for layer in LAYERS:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer.name}` LOCATION '{location}/{layer.name}'"
        )
    return [prefix + layer.name for layer in LAYERS]


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def register_table_location(spark: SparkSession, name: str, path: str) -> None:
    """Create or update a catalog view over the Parquet data at `path`."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {name} AS SELECT * FROM parquet.`{files.qualify_path(spark, path).replace('`', '``')}`"
    )


@contextmanager
def replacing_table(rows: DataFrame, name: str, location: str) -> Iterator[None]:
    """Stage a new table version, then commit and register it if the block exits without an error."""
    table = VersionedTable(rows.sparkSession, location)
    version = table.stage(rows)
    yield
    table.commit(version)
    register_table_location(rows.sparkSession, name, table.current_folder())


def overwrite_table(rows: DataFrame, name: str, location: str) -> None:
    """Atomically overwrite a table's data and schema. Readers see the old version until the write succeeds."""
    with replacing_table(rows, name, location):
        pass


class Lakehouse:
    """The three layer tables under one root. `prefix` avoids name collisions when several roots share a catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        create_layers(spark, self.root, prefix)
        # The catalog may be new, or a job may have stopped between committing a version and registering it.
        for layer in LAYERS:
            if version_dir := self.current_folder(layer):
                self.attach(layer, version_dir)

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Lakehouse"]:
        """Yield an empty lakehouse in the shared scratch directory.

        The schemas are dropped when the block exits; the data is kept until the application ends.
        """
        root = create_scratch_dir(spark, "layers")
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        # Dropping a schema deletes its directory, so keep the schema locations separate from the data.
        schemas = create_layers(spark, f"{root}/schemas", prefix)
        try:
            yield cls(spark, root, prefix)
        finally:
            for name in schemas:
                spark.sql(f"DROP SCHEMA `{name}` CASCADE")

    @property
    def export_folder(self) -> str:
        """The directory where the gold table is exported for training."""
        return f"{self.root}/export"

    def table_name(self, layer: Layer) -> str:
        """Return the schema-qualified name of the layer's table."""
        return f"`{self.prefix}{layer.name}`.{layer.table}"

    def location(self, layer: Layer) -> str:
        """Return the directory that holds the versions of the layer's table."""
        return f"{self.root}/{layer.name}/{layer.table}"

    def current_folder(self, layer: Layer) -> str | None:
        """Return the directory of the table's latest committed version, if any."""
        return VersionedTable(self.spark, self.location(layer)).current_folder()

    def attach(self, layer: Layer, path: str) -> None:
        """Register existing Parquet data as the layer's table, without copying it."""
        register_table_location(self.spark, self.table_name(layer), path)

    def read(self, layer: Layer) -> DataFrame:
        """Return a snapshot of the layer's table, unaffected by later overwrites."""
        return scan_table(self.spark, self.table_name(layer))

    def replace(self, layer: Layer, rows: DataFrame) -> None:
        """Overwrite the data and schema of the layer's table."""
        overwrite_table(rows, self.table_name(layer), self.location(layer))
