"""Nearest-centroid language identification with several TF-IDF centroids per language."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    to_list_array,
    to_python_strings,
    apply_text_udf,
    iter_text_slices,
)
from txnrisk.llm.columns import sanitize_text, with_struct_fields
from txnrisk.llm.examples import uniform_draw

UNDETERMINED = "und"
DIMENSIONS = 2**16

_MAX_NGRAM_LENGTH = 4
_CLUSTERING_ROUNDS = 10
# A language's rejection threshold is this fraction of its examples' 5th-percentile cosine similarity.
_REJECTION_SHARE = 0.25
_REJECTION_QUANTILE = 0.05
# 2^32 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str) -> SparseVector:
    """Return a text's hashed character 1- to 4-grams and their counts, or an empty vector if it has no letters.

    Case is ignored, and each run of non-letters is collapsed into a single word boundary.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        )
    features = np.sort(
        (np.concatenate(ngram_hashes) >> 16).astype(np.uint16), kind="stable"
    )
    boundaries = np.flatnonzero(
        np.concatenate([[True], features[1:] != features[:-1], [True]])
    )
    return features[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def compute_tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    """Return a text's L2-normalized sparse TF-IDF vector, using square-root term frequencies."""
    features, counts = count_ngrams(text)
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids (one per column), with each centroid's language and minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray


def _compute_idf(examples: DataFrame, n_docs: int) -> np.ndarray:
    """Compute smoothed IDF weights over all examples, pre-aggregating to one count per feature in each task."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                features = np.concatenate(
                    [
                        count_ngrams(text)[0]
                        for text in to_python_strings(batch["text"][row_slice])
                    ]
                )
                doc_freqs += np.bincount(features, minlength=DIMENSIONS)
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    counts = (
        counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_freqs = np.bincount(
        counts["feature"].to_numpy(), counts["documents"].to_numpy(), DIMENSIONS
    )
    return (np.log((1 + n_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _spherical_k_means(
    vectors: list[SparseVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `n_clusters` unit centroids as columns, and each vector's cosine similarity to the nearest one.

    Clusters are initialized by binning on text length, the main source of variation within a language.
    """
    sizes = [len(features) for features, _ in vectors]
    features, weights = map(np.concatenate, zip(*vectors))
    assignments = (
        np.argsort(np.argsort(sizes, kind="stable")) * n_clusters // len(vectors)
    )
    for _ in range(_CLUSTERING_ROUNDS):
        sums = np.bincount(
            np.repeat(assignments * DIMENSIONS, sizes) + features,
            weights,
            n_clusters * DIMENSIONS,
        )
        sums = sums.reshape(n_clusters, DIMENSIONS)[np.unique(assignments)]
        centroids = np.ascontiguousarray(
            sums.T / np.linalg.norm(sums, axis=1), np.float32
        )
        similarities = np.array(
            [values @ centroids.take(indices, axis=0) for indices, values in vectors]
        )
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1)


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples: int = 1_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a language identifier on `text` and `lang`, ignoring rows with a null in either or with no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted in a single
    task on a hash-based sample of at most `max_examples` distinct texts. More than `max_languages` languages
    raises `ValueError`, which bounds the model size (256 KiB per centroid).
    """
    examples = docs.dropna(subset=["lang", "text"]).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    examples = examples.withColumn("draw", uniform_draw("text")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    language_stats = examples.groupBy("lang").agg(
        F.count("*").alias("rows"), F.min("draw").alias("least")
    )
    language_stats = language_stats.take(max_languages + 1)
    if len(language_stats) > max_languages:
        raise ValueError(f"The examples have more than {max_languages} languages")
    idf = _compute_idf(examples, sum(stats.rows for stats in language_stats))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = [
            compute_tfidf_vector(text, idf)
            for text in to_python_strings(sample.sort_by("draw")["text"])
        ]
        centroids, similarities = _spherical_k_means(vectors, centroids_per_language)
        threshold = _REJECTION_SHARE * np.quantile(similarities, _REJECTION_QUANTILE)
        n_centroids = centroids.shape[1]
        columns = [
            sample["lang"][:n_centroids],
            np.arange(n_centroids),
            to_list_array(centroids.T, [DIMENSIONS] * n_centroids),
        ]
        return pa.table(
            [*columns, np.full(n_centroids, threshold, np.float64)],
            ["lang", "number", "centroid", "floor"],
        )

    cutoffs_json = json.dumps(
        {
            stats.lang: max(stats.least, max_examples / stats.rows)
            for stats in language_stats
        }
    )
    cutoff = F.from_json(F.lit(cutoffs_json), "map<string, double>")[F.col("lang")]
    sample = examples.filter(F.col("draw") <= cutoff).dropDuplicates(["lang", "draw"])
    sample = sample.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    clustered = (
        sample.filter(F.col("rank") <= max_examples)
        .groupBy("lang")
        .applyInArrow(
            fit_centroids,
            "lang string, number long, centroid array<float>, floor double",
        )
    )
    fitted = clustered.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        tuple(fitted["lang"].to_pylist()),
        fitted["floor"].to_numpy(),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_language`, the `cosine` similarity to the nearest centroid, and the predicted `language`.

    The prediction is `und` if the similarity is below the rejection threshold, as for an unknown language. Both
    language columns are `und`, with cosine 0, if the text is null or has no letters, or if the model is empty.
    Ties go to the language that sorts first. Existing columns with these three names are replaced and all others
    pass through. Rows are processed independently, so duplicates get identical results and empty input gives
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.centroids)
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    thresholds = np.append(model.floors, 0.0)
    undetermined_index = len(model.languages)

    def classify_batch(texts: pa.Array) -> pa.Array:
        idf, centroids = broadcast_model.value
        nearest = np.full(len(texts), undetermined_index)
        max_similarities = np.zeros(len(texts))
        for i, text in enumerate(to_python_strings(texts)):
            features, weights = compute_tfidf_vector(text, idf)
            if len(features) and undetermined_index:
                similarities = weights @ centroids.take(features, axis=0)
                nearest[i], max_similarities[i] = similarities.argmax(), min(
                    similarities.max(), 1.0
                )
        predictions = np.where(
            max_similarities >= thresholds[nearest], nearest, undetermined_index
        )
        columns = [
            languages.take(nearest),
            pa.array(max_similarities),
            languages.take(predictions),
        ]
        return pa.StructArray.from_arrays(
            columns, ["nearest_language", "cosine", "language"]
        )

    result = apply_text_udf(
        classify_batch,
        "nearest_language string, cosine double, language string",
        sanitize_text(),
    )
    return with_struct_fields(docs, result, "nearest_language", "cosine", "language")
