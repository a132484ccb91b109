"""Test the toxicity and quality classifiers on held-out data and on synthetic abusive and junk texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    create_labels_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_by_key, compute_pairwise_auc, collect_records, values
from txnrisk.llm import queries
from txnrisk.llm.examples import sample_labelled_examples
from txnrisk.llm.quality import score_quality, train_quality_model
from txnrisk.llm.toxicity import score_toxicity, train_toxicity_model
from txnrisk.llm.toxicity_features import FEATURES, Lexicon, toxicity_features

CLASSIFIERS = {
    "toxic": (train_toxicity_model, score_toxicity, queries.toxicity_scores),
    "quality": (train_quality_model, score_quality, queries.quality_scores),
}


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(1)
    abusive_texts = [
        f"{generate_text(rng, 40)} you zorb{generate_text(rng, 1)} {generate_text(rng, 20)} zorb{generate_text(rng, 1)}"
        for _ in range(40)
    ]
    junk_texts = [" | ".join(generate_text(rng, 80).upper().split()) for _ in range(40)]
    docs = create_documents_df(
        spark,
        [
            *abusive_texts,
            *junk_texts,
            *(generate_text(rng, rng.randint(5, 200)) for _ in range(200)),
            None,
            "",
        ],
    )
    return {
        "toxic": train_toxicity_model(
            docs, create_labels_df(spark, [1] * 40 + [0] * 241 + [None]), n_trees=5
        ),
        "quality": train_quality_model(
            docs, create_labels_df(spark, [1] * 40 + [0] * 40 + [1] * 201 + [None])
        ),
    }


def extract_nonzero_features(*texts):
    lexicon = Lexicon(pa.array(["blarg", "zorb*"]), np.float32([[0.5], [0.9]]))
    rows = toxicity_features(
        pa.array(texts), lexicon, np.zeros(len(texts), int)
    ).to_pylist()
    return [
        {name: value for name, value in zip(FEATURES, row, strict=True) if value}
        for row in rows
    ]


def test_features_capture_second_person_capitals_and_obfuscation_per_document():
    all_caps, lexicon_match, second_person, empty = extract_nonzero_features(
        "YOU total 1d10t!! ok", "Zorbing, blarg blargs", "you", " "
    )
    assert all_caps == {
        "insult_peak": 1,
        "second_person_proximity": 0.5,
    } | dict.fromkeys(
        "insult_density second_person_density addressed_density capitals_rate exclamation_rate punctuation_rate "
        "obfuscation_rate obfuscated_abuse_rate".split(),
        0.25,
    )
    assert (lexicon_match["weak_peak"], lexicon_match["strong_peak"]) == (
        2,
        1,
    ) and "second_person_proximity" not in lexicon_match
    assert (second_person, empty) == ({"second_person_density": 1}, {})


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(
    spark, strained, larger_sample_dir, tmp_path, label
):
    query = CLASSIFIERS[label][2]
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    predictions = collect_by_key(query(spark, larger_sample_dir), "doc_id")
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    assert len(predictions) == docs.count()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in predictions.values()
    )
    held_out = [
        predictions[row["doc_id"]] | row
        for row in collect_records(labels_df)
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] == row[label] for row in held_out]) >= 0.93
    assert (
        compute_pairwise_auc(
            [row["score"] for row in held_out], [row[label] for row in held_out]
        )
        >= 0.9
    )

    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in held_out])
    flipped_labels_df = labels_df.withColumn(
        label, F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(
        collect_by_key(query(strained, str(tmp_path)), "doc_id"), "score"
    ) == pytest.approx(values(predictions, "score"))


def test_detects_unseen_variants_of_abusive_words(spark, models):
    clean_text = generate_text(random.Random(2), 60)
    docs = create_documents_df(spark, [clean_text, f"{clean_text} you zorbqq, zorbxx"])
    clean_score, abusive_score = (
        row.toxicity for row in score_toxicity(docs, models["toxic"]).collect()
    )
    assert clean_score < 0.3 <= abusive_score


def test_detects_junk_in_long_document_with_clean_prefix(spark, models):
    clean_text = generate_text(random.Random(3), 20_000)
    docs = create_documents_df(
        spark,
        [
            clean_text,
            clean_text[:2_000] + " | ".join(clean_text.upper().split()),
            None,
            "",
        ],
    )
    scores = [row.quality for row in score_quality(docs, models["quality"]).collect()]
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2:] == [0, 0]


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_edge_case_rows_and_preserves_columns(spark, models, label):
    score_fn = CLASSIFIERS[label][1]
    docs = create_edge_case_documents_df(spark)
    scored_df = score_fn(docs, models[label], "margin")
    rows = scored_df.collect()
    assert (
        scored_df.columns == docs.columns
        and scored_df.drop("margin").collect() == docs.drop("margin").collect()
    )
    assert all(0 <= row.margin <= 1 for row in rows)
    assert rows[0].margin == rows[1].margin and rows[5].margin == rows[6].margin
    assert score_fn(create_documents_df(spark, []), models[label]).isEmpty()


@pytest.mark.parametrize("label, unlabelled_score", [("toxic", 0), ("quality", 1)])
def test_training_without_both_classes_returns_constant_model(
    spark, label, unlabelled_score
):
    train_fn, score_fn, _ = CLASSIFIERS[label]
    single_class_df = create_labels_df(spark, [1 - unlabelled_score] * 9)
    for docs, expected in (
        (create_documents_df(spark, []), unlabelled_score),
        (create_edge_case_documents_df(spark), 1 - unlabelled_score),
    ):
        assert (
            score_fn(
                create_documents_df(spark, ["any text"]),
                train_fn(docs, single_class_df),
                "score",
            )
            .first()
            .score
            == expected
        )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_training_handles_small_edge_case_dataset(spark, label):
    train_fn, score_fn, _ = CLASSIFIERS[label]
    docs = create_edge_case_documents_df(spark)
    model = train_fn(
        docs,
        create_labels_df(spark, [0, 1] * 5),
        **({"n_trees": 2} if label == "toxic" else {}),
    )
    assert all(0 <= row.score <= 1 for row in score_fn(docs, model, "score").collect())


def test_sample_is_bounded_and_contains_only_labelled_documents(spark):
    docs = create_documents_df(spark, list("abcdefgh"))
    labels_df = create_labels_df(spark, [None, 7, *[1, 0] * 20])
    texts = [
        row.text
        for row in sample_labelled_examples(
            docs, labels_df.union(labels_df), 5
        ).collect()
    ]
    assert len(set(texts)) == len(texts) == 5 and not {"a", "b"} & set(texts)
