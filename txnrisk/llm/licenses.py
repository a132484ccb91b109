"""License detection with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over sparse word unigrams and bigrams predicts a paragraph's license family. The
unknown class is calibrated on held-out examples, and each prediction is confirmed against the family's templates.
The model is embedded in the query plan as a literal, so a scan needs no shuffle and no Python UDF.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.calibration import Sigmoid, fit_sigmoid
from txnrisk.llm.columns import sanitize_text
from txnrisk.llm.examples import checkpoint_for_training, sample_by_id, uniform_draw
from txnrisk.llm.license_templates import HARD_NEGATIVES, TEMPLATES, UNKNOWN

# English stop words, used as features only in a bigram with a non-stop word.
_STOP_WORDS = frozenset(
    "a and are as at be by for from in is it of on or that the this to was with".split()
)
_EXAMPLES_PER_CLASS = 600
_WORD_DROPOUT = 0.05
_HOLDOUT_FRACTION = 0.2
_MIN_BIGRAMS = 6
# Map lookups in Spark are linear scans, so the weights are sharded across this many small maps.
_WEIGHT_MAPS = 512

Templates = dict[str, list[list[str]]]


@dataclass(frozen=True)
class LicenseModel:
    """Classifier weights by n-gram and class (unknown class first), and each family's templates as bigrams."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: Templates
    calibration: Sigmoid = Sigmoid(1.0, 0.0)


def _nested_literal(value: object, schema: str) -> Column:
    """Build an expression for a nested value that the optimizer constant-folds into one literal."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: str = "words") -> Column:
    pairs = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    paragraphs = F.posexplode(F.split(sanitize_text(), separator)).alias(
        "paragraph_index", "paragraph"
    )
    return docs.select("doc_id", paragraphs).withColumn("words", _words("paragraph"))


def _add_column_and_filter(
    df: DataFrame, name: str, value: Column, condition: str
) -> DataFrame:
    """Add a column and filter on it, evaluating the column once. A plain filter would evaluate it twice."""
    wrapped = df.withColumn(name, F.array(value))
    return wrapped.withColumn(
        name, F.explode(F.expr(f"filter({name}, {name} -> {condition})"))
    )


def _with_features(paragraphs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add `grams`, the vocabulary n-grams found in `words`, and drop rows with no features to classify on."""
    vocabulary_sql = ", ".join(f"'{ngram}'" for ngram in vocabulary)
    matched_ngrams = F.expr(
        f"array_distinct(filter(candidates, gram -> gram IN ({vocabulary_sql})))"
    )
    candidates = paragraphs.withColumn("candidates", F.concat("words", _bigrams()))
    return _add_column_and_filter(
        candidates, "grams", matched_ngrams, "size(grams) > 0"
    ).drop("candidates")


def _logits(model: LicenseModel) -> Column:
    weight_maps = [{} for _ in range(_WEIGHT_MAPS)]
    for ngram, weights in model.weights.items():
        weight_maps[zlib.crc32(ngram.encode()) % _WEIGHT_MAPS][ngram] = weights
    weight_lookup = _nested_literal(weight_maps, "array<map<string, array<double>>>")

    def add_weights(logits: Column, ngram: Column) -> Column:
        weights = F.get(weight_lookup, (F.crc32(ngram) % _WEIGHT_MAPS).cast("int"))[
            ngram
        ]
        return F.zip_with(logits, weights, lambda logit, weight: logit + weight)

    return F.aggregate(
        "grams", _nested_literal(model.intercepts, "array<double>"), add_weights
    )


def _prediction(model: LicenseModel) -> Column:
    """Return the top `family`, its `probability`, and the `margin` of all families over the unknown class."""

    def predict(logits: Column) -> Column:
        family_logits = F.slice(logits, 2, len(model.classes))
        max_logit = F.array_max(family_logits)
        sum_exp = F.aggregate(
            family_logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
        margin = max_logit + F.log(sum_exp) - logits[0]
        family = F.get(
            _nested_literal(model.classes, "array<string>"),
            F.array_position(family_logits, max_logit).cast("int"),
        )
        probability = model.calibration(margin) / sum_exp
        return F.struct(
            family.alias("family"),
            margin.alias("margin"),
            probability.alias("probability"),
        )

    return F.transform(F.array(_logits(model)), predict)[0]


def _similarity(templates: Column) -> Column:
    """Return the highest overlap coefficient between the paragraph's `bigrams` and any template."""

    def overlap(template: Column) -> Column:
        denominator = F.least(
            F.size(template), F.greatest(F.size("bigrams"), F.lit(_MIN_BIGRAMS))
        )
        return F.try_divide(F.size(F.array_intersect(template, "bigrams")), denominator)

    return F.coalesce(F.array_max(F.transform(templates, overlap)), F.lit(0.0))


def _augment_templates(
    templates_df: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Generate class-balanced examples from templates, using word dropout and random crops of long templates."""

    def draw(salt: Column | str) -> Column:
        return uniform_draw(F.col("text"), F.col("variant"), F.lit(salt))

    num_variants = F.ceil(
        _EXAMPLES_PER_CLASS
        / _nested_literal(class_counts, "map<string, int>")[F.col("family")]
    )
    num_variants = F.greatest(num_variants, F.lit(4)) * F.when(
        F.size("words") > 16, 4
    ).otherwise(1)
    cropped = F.slice(
        "words", (draw("start") * (F.size("words") - 11)).cast("int") + 1, 12
    )
    words = F.when((F.size("words") > 16) & (draw("cut") < 0.7), cropped).otherwise(
        F.col("words")
    )
    return (
        templates_df.withColumn(
            "variant", F.explode(F.sequence(F.lit(1), num_variants))
        )
        .withColumn(
            "words", F.filter(words, lambda _, index: draw(index) >= _WORD_DROPOUT)
        )
        .select("family", "words", draw("fold").alias("draw"))
    )


def _sample_negative_examples(
    paragraphs: DataFrame, templates: Templates, limit: int
) -> DataFrame:
    """Sample up to `limit` distinct paragraphs that resemble no template, labeled as the unknown class."""
    all_templates = _nested_literal(
        [bigrams for family in templates.values() for bigrams in family],
        "array<array<string>>",
    )
    has_template_bigrams = (
        F.size(F.filter("grams", lambda ngram: ngram.contains(" "))) > 1
    )
    return (
        paragraphs.select("words", "grams", uniform_draw(F.col("words")).alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .withColumn("bigrams", _bigrams())
        .filter(~has_template_bigrams | (_similarity(all_templates) < 0.5))
        .select(
            F.lit(UNKNOWN).alias("family"),
            "grams",
            uniform_draw(F.col("draw")).alias("draw"),
        )
    )


def _fit(
    examples: DataFrame, vocabulary: list[str], classes: list[str], templates: Templates
) -> LicenseModel:
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(
        vectorizer.transform(examples.filter(F.col("draw") >= _HOLDOUT_FRACTION))
    )
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
    )
    model = LicenseModel(
        classes,
        lr_model.interceptVector.toArray().round(3).tolist(),
        weights,
        templates,
    )
    holdout = examples.filter(F.col("draw") < _HOLDOUT_FRACTION)
    margins = holdout.select(
        F.least("label", F.lit(1)).alias("label"),
        _prediction(model)["margin"].alias("margin"),
    )
    return replace(model, calibration=fit_sigmoid(margins))


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    max_documents: int = 1_000,
    max_paragraphs: int = 5_000,
    separator: str = r"\n+",
) -> LicenseModel:
    """Train a license classifier on (family, text) `templates`, with hard negatives and `docs` as the unknown class.

    A hash-based sample of at most `max_documents` documents provides up to `max_paragraphs` negative examples;
    paragraphs that resemble a template are excluded. `docs` may be empty. 20% of all examples are held out to
    calibrate the unknown class.
    """
    records = [{"family": family, "text": text} for family, text in templates]
    records += [{"family": UNKNOWN, "text": text} for text in HARD_NEGATIVES]
    template_rows = F.inline(
        _nested_literal(records, "array<struct<family string, text string>>")
    )
    templates_df = (
        docs.sparkSession.range(1)
        .select(template_rows)
        .withColumn("words", _words("text"))
    )
    templates_by_family = defaultdict(list)
    ngrams = set()
    for row in (
        templates_df.filter(F.col("family") != UNKNOWN)
        .withColumn("bigrams", _bigrams())
        .collect()
    ):
        templates_by_family[row.family].append(sorted(set(row.bigrams)))
        ngrams.update(row.words, row.bigrams)
    classes = [UNKNOWN, *sorted(templates_by_family)]
    vocabulary = sorted(
        ngram for ngram in ngrams if not _STOP_WORDS.issuperset(ngram.split())
    )

    sample = _split_paragraphs(
        sample_by_id(docs, docs.select("doc_id").distinct(), max_documents), separator
    )
    negatives = _sample_negative_examples(
        _with_features(sample, vocabulary), templates_by_family, max_paragraphs
    )
    variants = _with_features(
        _augment_templates(
            templates_df, Counter(record["family"] for record in records)
        ),
        vocabulary,
    )
    label = (
        F.array_position(_nested_literal(classes, "array<string>"), F.col("family")) - 1
    )
    examples = (
        variants.select(*negatives.columns)
        .union(negatives)
        .select("draw", label.alias("label"), "grams")
    )
    with checkpoint_for_training(examples) as examples:
        return _fit(examples, vocabulary, classes, dict(templates_by_family))


def scan_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    separator: str = r"\n+",
) -> DataFrame:
    """Classify every paragraph and return those assigned to a license family rather than the unknown class.

    Each row has `doc_id`, `paragraph_index`, `paragraph`, `family`, its calibrated `probability`, the `similarity`
    to the family's closest template, and `confirmed` (whether that reaches `min_similarity`). `separator` is the
    paragraph delimiter regex. Null or empty text yields no findings, duplicate rows yield duplicate findings,
    ties go to the family that sorts first, and columns other than `doc_id` and `text` are ignored.
    """
    paragraphs = _with_features(_split_paragraphs(docs, separator), list(model.weights))
    findings = _add_column_and_filter(
        paragraphs,
        "found",
        _prediction(model),
        f"found.probability >= {min_probability}",
    )
    templates = _nested_literal(model.templates, "map<string, array<array<string>>>")[
        F.col("found.family")
    ]
    return (
        findings.withColumn("bigrams", F.array_distinct(_bigrams()))
        .withColumn("similarity", _similarity(templates))
        .select(
            "doc_id",
            "paragraph_index",
            "paragraph",
            "found.family",
            "found.probability",
            "similarity",
        )
        .withColumn("confirmed", F.col("similarity") >= min_similarity)
    )


def document_licenses(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Summarize the findings from `scan_paragraphs` for each row of `docs`.

    `license` and `probability` come from the most probable confirmed finding, defaulting to `unknown` and 0.
    `families` lists all confirmed families and `unconfirmed` counts the other findings. Rows with the same id,
    including a null id, share their findings. Empty input returns an empty result.
    """
    confirmed = F.when(F.col("confirmed"), F.struct("probability", "family"))
    summary = findings.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.max(confirmed).alias("best"),
        F.array_sort(F.collect_set(confirmed["family"])).alias("families"),
        F.count_if(~F.col("confirmed")).alias("unconfirmed"),
    )
    return (
        docs.select("doc_id")
        .join(summary, F.expr("doc_id <=> found_in"), "left")
        .selectExpr(
            "doc_id",
            f"nvl(best.family, '{UNKNOWN}') AS license",
            "nvl(best.probability, 0) AS probability",
            "nvl(families, array()) AS families",
            "nvl(unconfirmed, 0) AS unconfirmed",
        )
    )
