"""Small synthetic corpora and brute-force reference helpers for the LLM tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "anchor bucket component content count digest draw features fingerprint fold grams group inputs kept label length "
    "margin node part position prediction probability rank rawPrediction row set shard size split words _salt a.b"
).split()
LONG_TEXT = " ".join(f"word{i % 9_973}x{i % 101}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "same words twice",
    "same words twice",
    "İ ǅ 😀 \x00 漢字",
    LONG_TEXT,
]


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns. IDs default to sequential integers starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create documents from `EDGE_CASE_TEXTS`, a duplicate row and a null-ID row, with all-null conflicting columns."""
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "one", "nameless"],
        [*range(len(EDGE_CASE_TEXTS)), 4, None],
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None).cast("date")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def create_labels_df(spark: SparkSession, labels: Sequence[int | None]) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(range(len(labels)), pa.int64()),
                "label": pa.array(labels, pa.int32()),
            }
        )
    )


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ri mo en sul ka ver ne"
) -> str:
    """Generate text in a synthetic language by combining random syllables into words."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
