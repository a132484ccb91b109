"""Test language identification on held-out sample documents and on two synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import collect_by_key, collect_records
from txnrisk.llm import queries
from txnrisk.llm.language import count_ngrams, identify_language, train_language_model

SYLLABLES = {"north": "ta ri mo en sul ka", "south": "que ção ei lh ar os"}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    languages = ["north"] * 200 + ["south"] * 3
    rows = [
        (generate_text(rng, rng.randint(10, 60), SYLLABLES[language]), language)
        for language in languages
    ]
    rows += [(None, "lost"), ("123", "digits"), ("orphan", None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus, max_examples=50)


def test_predicts_held_out_document_languages_without_leakage(
    spark, larger_sample_dir, tmp_path
):
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    predictions = collect_by_key(
        queries.language_predictions(spark, larger_sample_dir), "doc_id"
    )
    held_out = [
        predictions[row["doc_id"]] | row
        for row in collect_records(docs)
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == row["lang"] and not row["rejected"]
                for row in held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    masked_lang = F.when(
        F.col("doc_id").isin([row["doc_id"] for row in held_out]), "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_by_key(queries.language_predictions(spark, str(tmp_path)), "doc_id")
        == predictions
    )


def test_model_has_full_corpus_idf_and_multiple_unit_norm_centroids(corpus, model):
    texts = [
        row.text for row in corpus.filter(F.col("lang").isin(*SYLLABLES)).collect()
    ]
    doc_frequencies = np.bincount(
        np.concatenate([count_ngrams(text)[0] for text in texts]),
        minlength=len(model.idf),
    )
    assert np.allclose(model.idf, np.log((1 + len(texts)) / (1 + doc_frequencies)) + 1)
    assert set(model.languages) == set(SYLLABLES) and model.languages.count("north") > 1
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_rejects_unknown_language_by_centroid_distance(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 30, syllables)
        for syllables in (*SYLLABLES.values(), "при вет мир ско", "zby fjw xyg")
    ]
    predictions = identify_language(create_documents_df(spark, texts), model).collect()
    assert [row.language for row in predictions] == ["north", "south", "und", "und"]
    assert {row.nearest_language for row in predictions} == set(SYLLABLES)


def test_nearest_language_is_undetermined_only_for_texts_without_letters(spark, model):
    docs = create_edge_case_documents_df(spark).withColumn("cosine", F.lit("replaced"))
    predictions = identify_language(docs, model).collect()
    assert [
        (row.nearest_language, row.language, row.cosine) for row in predictions[:4]
    ] == [("und", "und", 0)] * 4
    assert len(predictions) == docs.count() and all(
        row.nearest_language in SYLLABLES for row in predictions[4:]
    )
    assert identify_language(create_documents_df(spark, []), model).isEmpty()


def test_empty_model_predicts_undetermined_and_exceeding_max_languages_raises(
    spark, corpus
):
    empty_model = train_language_model(corpus.limit(0))
    assert (
        identify_language(create_documents_df(spark, ["text"]), empty_model)
        .first()
        .language
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(corpus, max_languages=1)
