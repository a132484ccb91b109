"""Queries that run each corpus operator on the full tables of a data directory, given `(spark, data_dir)`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.embedding_dedup import find_near_duplicate_vectors
from txnrisk.llm.exact_dedup import find_exact_duplicates
from txnrisk.llm.html_text import extract_main_text
from txnrisk.llm.language import identify_language, train_language_model
from txnrisk.llm.licenses import document_licenses, scan_paragraphs, train_license_model
from txnrisk.llm.minhash_dedup import find_near_duplicates
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.quality import QualityModel, score_quality, train_quality_model
from txnrisk.llm.sentence_pieces import decode_pieces, encode_pieces
from txnrisk.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from txnrisk.sources.inputs import input_path

DECISION_THRESHOLD = 0.3
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    return spark.read.parquet(input_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label).alias("label"))
    )


def _to_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `labels.toxic`, holding out a quarter of the documents."""
    labels = _training_labels(spark, data_dir, "toxic", _in_fold(4, 2))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on `labels.quality`, holding out a fifth of the documents."""
    labels = _training_labels(spark, data_dir, "quality", _in_fold(5, 0))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, predicted label and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
        "score",
    )
    return _to_predictions(scored_df, _in_fold(4, 2))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, predicted label and holdout flag."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"),
        quality_model(spark, data_dir),
        "score",
    )
    return _to_predictions(scored_df, _in_fold(5, 0))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    segments = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% similarity over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs = read_table(spark, data_dir, "documents")
    return document_licenses(docs, scan_paragraphs(docs, train_license_model(docs)))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the documents, then predict each one's language and flag low-confidence results."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    return identify_language(docs, train_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(read_table(spark, data_dir, "documents"), model_path)
    return decode_pieces(encoded_df, model_path, output="decoded").selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = nvl(text, '') AS round_trip",
    )
