"""Test exact deduplication against the reference SQL query in DuckDB."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, collect_records
from txnrisk.llm import exact_dedup, queries
from txnrisk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def run_reference_sql(docs) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()


def create_skewed_corpus(spark):
    rng = random.Random(1)
    duplicate_texts = [
        rng.choice(["the same text", "thesame text", "the\tsame\v\ftext\r\n"])
        for _ in range(600)
    ]
    shared_prefix_texts = [
        f"all of these begin with the same words {generate_text(rng, 1)}"
        for _ in range(300)
    ]
    texts = [
        *duplicate_texts,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS,
        "The same text",
        "the same text",
        "é ",
        "é",
        "😀😀 ",
        " 😀😀",
    ]
    return create_documents_df(spark, rng.sample(texts, len(texts)))


def test_query_matches_reference_sql(spark, larger_sample_dir):
    expected = run_reference_sql(
        queries.read_table(spark, larger_sample_dir, "documents")
    )
    assert_same_rows(
        collect_records(queries.exact_duplicates(spark, larger_sample_dir)), expected
    )


def test_hot_key_is_split_across_partitions_and_counted_correctly(strained):
    docs = create_skewed_corpus(strained)
    expected = run_reference_sql(docs)
    assert_same_rows(collect_records(find_exact_duplicates(docs)), expected)
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs).collect()
    ) == sorted(row["doc_id"] for row in expected if row["kept"])
    runs_df = exact_dedup._sort_into_runs(docs)
    assert (
        runs_df.select("split", F.spark_partition_id())
        .distinct()
        .filter("split")
        .count()
        > 1
    )
    assert get_executed_plan(runs_df).count("Exchange rangepartitioning") == 1
    assert not any(
        keyword in get_executed_plan(runs_df)
        for keyword in ("hashpartitioning", "Python", "Arrow")
    )


def test_hash_collisions_do_not_merge_distinct_texts(strained, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda column: (
            original_xxhash64(column) % 1
            if column == "content"
            else original_xxhash64(column)
        ),
    )
    docs = create_skewed_corpus(strained)
    assert_same_rows(
        collect_records(find_exact_duplicates(docs)), run_reference_sql(docs)
    )


def test_keeps_one_row_per_duplicate_group_and_preserves_schema(spark):
    docs = create_edge_case_documents_df(spark)
    actual = collect_records(find_exact_duplicates(docs))
    assert sorted(
        (row["kept"], row["group_size"]) for row in actual if row["doc_id"] == 4
    ) == [(False, 2), (True, 2)]
    assert {row["keep_id"] for row in actual if row["doc_id"] in (0, 1, 2)} == {2}
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        2,
        3,
        4,
        5,
        7,
        8,
        None,
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
