"""A toxicity classifier: gradient-boosted trees over dense text features, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import apply_text_udf
from txnrisk.llm.calibration import fit_isotonic
from txnrisk.llm.columns import make_unique_column_name, sanitize_text
from txnrisk.llm.examples import checkpoint_for_training, sample_labelled_examples
from txnrisk.llm.toxicity_features import (
    STEM_LENGTHS,
    STEM_MARKER,
    STRENGTH_TIERS,
    Lexicon,
    term_votes,
    toxicity_features,
)
from txnrisk.sources.scratch import materialized

_NUM_FOLDS = 5
_CONFIDENCE_Z_SCORE = 2.0
# Weight of the uncalibrated probability in the final score, to break ties where the isotonic curve is flat.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """The learned lexicon, GBT model and calibration. If `trees` is None, every text scores `fallback`."""

    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    fallback: float = 0.0


def _dedup_and_assign_folds(examples: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate cluster and label, so copies don't inflate counts, and assign a `fold`."""
    words = F.col("words")
    shingles = F.transform(words, lambda _, idx: F.xxhash64(F.slice(words, idx + 1, 5)))
    min_hash = F.when(
        F.size(words) > 20, F.array_min(F.slice(shingles, 1, F.size(words) - 4))
    )
    return (
        examples.withColumn("words", F.split("text", " "))
        .groupBy(F.coalesce(min_hash, F.xxhash64("text")).alias("family"), "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label", F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"))
    )


def _term_strength(toxic: Column, total: Column, base_rate: float) -> Column:
    """Return how far the Wilson lower bound of a term's toxic vote share exceeds `base_rate`, scaled to [0, 1]."""
    z_sq = _CONFIDENCE_Z_SCORE**2
    error_term = _CONFIDENCE_Z_SCORE * F.sqrt(
        toxic * (total - toxic) / F.greatest(total, F.lit(1)) + z_sq / 4
    )
    return F.greatest(
        ((toxic + z_sq / 2 - error_term) / (total + z_sq) - base_rate)
        / (1 - base_rate),
        F.lit(0.0),
    )


def _learn_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Build a lexicon of the strongest words and stems. Version k excludes fold k; the last version uses all folds."""
    votes = apply_text_udf(term_votes, "map<string, int>", F.col("text"))
    terms_df = examples.select("fold", "label", F.explode(votes).alias("term", "votes"))
    version_votes = [
        F.when(F.col("fold") != fold, F.col("votes")).otherwise(0)
        for fold in range(_NUM_FOLDS + 1)
    ]
    strengths = (
        _term_strength(F.sum(count * F.col("label")), F.sum(count), base_rate)
        for count in version_votes
    )
    top_terms = (
        terms_df.groupBy("term")
        .agg(F.array(*strengths).alias("strengths"))
        .filter(F.array_max("strengths") >= min(STRENGTH_TIERS.values()))
        .orderBy(F.array_max("strengths").desc(), "term")
        .take(max_terms)
    )
    term_strengths = dict(top_terms)
    # Drop stems that are no stronger than a word they match: that word explains their signal, so they only add noise.
    for word, word_strengths in top_terms:
        for stem in (
            {word[:length] + STEM_MARKER for length in STEM_LENGTHS}
            if word.isalpha()
            else ()
        ):
            if (
                stem in term_strengths
                and term_strengths[stem][-1] <= word_strengths[-1]
            ):
                del term_strengths[stem]
    strength_matrix = np.array(list(term_strengths.values()), np.float32).reshape(
        -1, len(version_votes)
    )
    return Lexicon(pa.array(list(term_strengths), pa.string()), strength_matrix)


def _features(lexicon: Lexicon, version: Column) -> Column:
    def compute_features(texts: pa.Array, versions: pa.Array) -> pa.Array:
        return toxicity_features(texts, lexicon, versions.to_numpy())

    return apply_text_udf(compute_features, "array<double>", sanitize_text(), version)


def _with_margin(
    df: DataFrame, trees: GBTClassificationModel, features: Column, margin_col: str
) -> DataFrame:
    """Add the GBT model's uncalibrated probability as `margin_col`, which must not already exist."""
    features_col = make_unique_column_name(df, "inputs")
    params = {trees.featuresCol: features_col, trees.probabilityCol: margin_col}
    params |= dict.fromkeys((trees.rawPredictionCol, trees.predictionCol), "")
    predictions_df = trees.transform(
        df.withColumn(features_col, array_to_vector(features)), params
    )
    return predictions_df.withColumn(
        margin_col, vector_to_array(F.col(margin_col))[1]
    ).drop(features_col)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    n_trees: int = 30,
) -> ToxicityModel:
    """Train on a hash-based sample of at most `max_examples` documents labelled 1 (toxic) or 0 in `labels`.

    The lexicon holds up to `max_terms` words and stems. Each example's features use an out-of-fold lexicon to
    prevent target leakage. Four folds are used to fit the trees and the fifth to calibrate them. If the training
    folds contain only one class, the model always predicts it, and with no examples every text scores 0.
    """
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=8,
        seed=0,
    )
    with materialized(
        _dedup_and_assign_folds(sample_labelled_examples(docs, labels, max_examples)),
        "examples",
    ) as examples:
        base_rate = examples.filter("fold > 0").agg(F.avg("label")).first()[0] or 0.0
        if base_rate in (0, 1):
            return ToxicityModel(fallback=base_rate)
        lexicon = _learn_lexicon(examples, base_rate, max_terms)
        features = _features(lexicon, F.col("fold")).alias("features")
        with checkpoint_for_training(
            examples.select("fold", "label", features)
        ) as features_df:
            trees = classifier.fit(
                features_df.filter("fold > 0").withColumn(
                    "features", array_to_vector("features")
                )
            )
            calibration = fit_isotonic(
                _with_margin(
                    features_df.filter("fold = 0"), trees, F.col("features"), "margin"
                )
            )
    return ToxicityModel(
        Lexicon(lexicon.terms, lexicon.strengths[:, -1:].copy()), trees, calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add or replace the `output` column with the probability that each text is toxic.

    Texts are never truncated. A null or empty text is scored on an all-zero feature vector. Rows are scored
    independently without a shuffle, so duplicate rows get the same score, other columns pass through, and empty
    input gives empty output.
    """
    if model.trees is None:
        return docs.withColumn(output, F.lit(model.fallback))
    margin_col, calibrated_col = (
        make_unique_column_name(docs, f"{output.lower()}_{step}")
        for step in ("margin", "calibrated")
    )
    scored_df = _with_margin(
        docs, model.trees, _features(model.lexicon, F.lit(0)), margin_col
    )
    params = {
        model.calibration.featuresCol: margin_col,
        model.calibration.predictionCol: calibrated_col,
    }
    score = F.col(calibrated_col) * (1 - _TIE_BREAK) + F.col(margin_col) * _TIE_BREAK
    return (
        model.calibration.transform(scored_df, params)
        .withColumn(output, score)
        .drop(margin_col, calibrated_col)
    )
