"""End-to-end pipeline tests on the sample corpus, with synthetic documents injected for each stage."""

import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df, create_edge_case_documents_df
from txnrisk.llm import queries
from txnrisk.sources import files
from txnrisk.sources.scratch import materialize_result

TOXIC, JUNK, COPY, NEAR_COPY, CLEAN = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def trained(spark, larger_sample_dir):
    return {
        name: getattr(queries, name)(spark, larger_sample_dir)
        for name in ("toxicity_model", "quality_model")
    }


@pytest.fixture(autouse=True)
def train_only_once(trained, monkeypatch):
    for name, model in trained.items():
        monkeypatch.setattr(queries, name, lambda spark, data_dir, model=model: model)


def test_pipeline_filters_at_each_stage_and_packs_remaining_documents(
    spark, larger_sample_dir, tmp_path, monkeypatch
):
    docs, labels_df = (
        queries.read_table(spark, larger_sample_dir, name)
        for name in ("documents", "labels")
    )
    clean_df = docs.join(
        labels_df.filter("quality = 1 AND toxic = 0"), "doc_id", "semi"
    )
    text = (
        clean_df.filter("lang = 'en' AND n_chars BETWEEN 1500 AND 2500")
        .orderBy("doc_id")
        .first()
        .text
    )
    words = text.split()
    cases = [
        f"{text} stupid idiot, pathetic loser, worthless moron",
        "$$$ ".join(words),
        text,
        f"{text} and so on",
    ]
    injected_df = create_documents_df(
        spark, [*cases, " ".join(reversed(words))], range(TOXIC, CLEAN + 1)
    )
    docs.unionByName(injected_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def materialize_and_record(compute, name):
        stage_outputs[name] = df = materialize_result(compute, name)
        ids_by_stage.append({row.doc_id for row in df.select("doc_id").collect()})
        return df

    stage_outputs, ids_by_stage = {}, []
    monkeypatch.setattr(corpus_pipeline, "materialize_result", materialize_and_record)
    assert corpus_pipeline.run(spark, str(tmp_path)) is stage_outputs["packing"]
    assert [
        name
        for name, df in stage_outputs.items()
        if files.exists(spark, df.inputFiles()[0])
    ] == ["packing"]
    assert [min(ids & set(range(TOXIC, CLEAN + 1))) for ids in ids_by_stage] == [
        JUNK,
        COPY,
        NEAR_COPY,
        CLEAN,
        CLEAN,
    ]
    assert (
        ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        > ids_by_stage[3]
        == ids_by_stage[4]
    )
    assert all(df.dtypes == docs.dtypes for df in list(stage_outputs.values())[:-1])
    clean_ids = {row.doc_id for row in clean_df.collect()}
    assert len(clean_ids & ids_by_stage[1]) >= 0.97 * len(clean_ids)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, larger_sample_dir, name, stage
):
    docs = create_edge_case_documents_df(spark)
    result_df = stage(spark, docs, larger_sample_dir)
    rows = result_df.collect()
    assert name == "packing" or (
        result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    )
    assert stage(spark, docs.limit(0), larger_sample_dir).isEmpty()
