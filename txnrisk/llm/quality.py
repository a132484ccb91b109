"""Text quality classifier based on compressed size under two zstandard dictionaries."""

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import as_bytes, apply_text_udf
from txnrisk.llm.calibration import Sigmoid, fit_sigmoid
from txnrisk.llm.columns import sanitize_text
from txnrisk.llm.examples import sample_by_hash, sample_labelled_examples
from txnrisk.sources.scratch import materialized

# Compress in chunks: in a single frame, matches against a long text's earlier content would displace the dictionary.
CHUNK_BYTES = 512

_COMPRESSION_LEVEL = 3
_MAX_DICTIONARY_BYTES = 2**16
_SAMPLE_BYTES_PER_BYTE = 32
# Short segments fill a dictionary with a class's typical phrases rather than with passages from a few texts.
_SEGMENT_BYTES = 32
_PRIOR_BYTES = 160


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the bytes saved by compressing each text with the good dictionary instead of the bad one."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.good, self.bad)
        )

        def compute_saving(text: bytes) -> int:
            chunks = (
                text[start : start + CHUNK_BYTES]
                for start in range(0, len(text), CHUNK_BYTES)
            )
            return sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            )

        return pa.array(map(compute_saving, as_bytes(texts)), pa.int64())


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries, the median saving per byte, and the margin-to-probability calibration."""

    dictionaries: CompressionDictionaries
    usual_margin: float
    calibration: Sigmoid


def _margin(saving: Column, size: Column, prior_margin: float) -> Column:
    """Return the saving per byte, smoothed towards `prior_margin` because savings on short texts are noisy."""
    return (saving + prior_margin * _PRIOR_BYTES) / (size + _PRIOR_BYTES)


def _label_exclusive_chunks(examples: DataFrame) -> DataFrame:
    """Split lines into chunks and return each distinct `chunk` that occurs under only one `label`.

    Shared boilerplate could otherwise end up in one dictionary by chance and dominate the score of short texts.
    """
    lines = examples.select(
        "label",
        F.explode(F.regexp_extract_all("text", F.lit(r"[^\n]+\n?"), 0)).alias("line"),
    )
    starts = F.sequence(F.lit(1), F.length("line"), F.lit(CHUNK_BYTES))
    chunk = F.explode(
        F.transform(
            starts, lambda start: F.substring(F.col("line"), start, F.lit(CHUNK_BYTES))
        )
    )
    chunks = lines.withColumn("line", F.col("line").cast("binary")).select(
        "label", chunk.alias("chunk")
    )
    return (
        chunks.groupBy("chunk")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


def _build_dictionaries(chunks: DataFrame, max_chunks: int) -> CompressionDictionaries:
    """Train two dictionaries of equal size, set by the minority class; a larger one would always compress better."""
    class_dfs = (
        sample_by_hash(chunks.filter(F.col("label") == label), "chunk", max_chunks)
        for label in (1, 0)
    )
    samples = [
        [bytes(row.chunk) for row in class_df.collect()] for class_df in class_dfs
    ]
    size_budget = (
        min(sum(map(len, sample)) for sample in samples) // _SAMPLE_BYTES_PER_BYTE
    )
    size = min(max(size_budget, CHUNK_BYTES), _MAX_DICTIONARY_BYTES)

    def build_dictionary(sample: list[bytes]) -> bytes:
        # The zstandard trainer rejects very small samples; their raw content works well enough as a dictionary.
        if len(sample) < 16 or sum(map(len, sample)) < 2 * size:
            return b"".join(sample)[:size]
        return zstandard.train_dictionary(
            size, sample, k=_SEGMENT_BYTES, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()

    return CompressionDictionaries(*map(build_dictionary, samples))


def _fit_calibration(
    dictionaries: CompressionDictionaries, examples: DataFrame
) -> QualityModel:
    saving = apply_text_udf(dictionaries.savings, "long", F.col("text"))
    savings_df = examples.select(
        "label", saving.alias("saving"), F.octet_length("text").alias("size")
    )
    with materialized(savings_df, "savings") as savings_df:
        median_margin = (
            savings_df.agg(F.median(F.col("saving") / F.col("size"))).first()[0] or 0.0
        )
        margins_df = savings_df.select(
            "label",
            _margin(F.col("saving"), F.col("size"), median_margin).alias("margin"),
        )
        return QualityModel(dictionaries, median_margin, fit_sigmoid(margins_df))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_chunks: int = 8_000,
) -> QualityModel:
    """Train on a hash-based sample of at most `max_examples` documents labelled 1 (good) or 0 (bad) in `labels`.

    Half of the sample supplies up to `max_chunks` chunks per dictionary, and the other half calibrates the
    margin; duplicate texts stay in the same split. If only one class is present, the model always predicts it,
    and with no examples it always predicts good.
    """
    examples = (
        sample_labelled_examples(docs, labels, max_examples)
        .filter("text != ''")
        .distinct()
    )
    with materialized(examples, "examples") as examples:
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return QualityModel(
                CompressionDictionaries(b"", b""),
                0.0,
                Sigmoid.constant(0 not in label_counts),
            )
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
        with materialized(
            _label_exclusive_chunks(examples.filter(~is_calibration)), "chunks"
        ) as chunks:
            dictionaries = _build_dictionaries(chunks, max_chunks)
        return _fit_calibration(dictionaries, examples.filter(is_calibration))


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "quality"
) -> DataFrame:
    """Add or replace the `output` column with the probability that each text is good quality.

    Texts are never truncated. A null or empty text scores 0. Rows are scored independently without a shuffle, so
    duplicate rows get the same score, other columns pass through unchanged, and empty input gives empty output.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    margin = _margin(
        apply_text_udf(model.dictionaries.savings, "long", sanitize_text()),
        size,
        model.usual_margin,
    )
    return docs.withColumn(
        output, F.when(size > 0, model.calibration(margin)).otherwise(0.0)
    )
