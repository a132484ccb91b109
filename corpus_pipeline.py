"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Both classifiers are
trained on the labelled documents in that directory, so a document's score does not depend on upstream stages.
Every stage except packing only filters rows and preserves the input columns, regardless of their names.
All stages return an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import queries
from txnrisk.llm.columns import make_unique_column_name
from txnrisk.llm.exact_dedup import drop_exact_duplicates
from txnrisk.llm.minhash_dedup import drop_near_duplicates
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.quality import score_quality
from txnrisk.llm.toxicity import score_toxicity
from txnrisk.sources.scratch import materialize_result, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are also scored; duplicate rows get the same score."""
    score_col = make_unique_column_name(docs, "toxicity")
    scored_df = score_toxicity(docs, queries.toxicity_model(spark, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) < queries.DECISION_THRESHOLD).drop(
        score_col
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including null and empty texts. Duplicate rows get the same score."""
    score_col = make_unique_column_name(docs, "quality")
    scored_df = score_quality(docs, queries.quality_model(spark, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) >= queries.DECISION_THRESHOLD).drop(
        score_col
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 0.8), keeping the lowest ID in each group.

    Rows with no words or a null ID are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences. A null or empty text yields one end-of-document token."""
    return pack_documents(
        docs,
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER),
        queries.END_OF_DOCUMENT,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage.

    Each stage's intermediates and materialized input are released once its output is written, so copies of the
    corpus do not accumulate.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    materialized_inputs = []
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
        release(*materialized_inputs)
        materialized_inputs = [docs]
    return docs
