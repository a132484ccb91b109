"""Sort-based exact text deduplication using only built-in Spark functions.

Normalized texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent,
and each row is compared byte for byte with the previous row. Hashes are used only for partitioning and never
establish that two texts are equal.

Two texts are duplicates if they are identical after removing ASCII whitespace, with null treated as empty. The
row with the longest original text is kept, with ties broken by smallest `doc_id` (nulls last). Fully identical
rows are reduced to exactly one. Empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.columns import quoted
from txnrisk.session import shuffle_partitions
from txnrisk.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

# Range keys use a prefix of this many bytes plus a hash, keeping the boundary sample small even for long texts.
_SPLITTER_BYTES = 16
_RUN_KEYS = ("opening", "fingerprint", "part")
_MIN_ROWS_PER_PART = 64


def normalize_text(text: Column) -> Column:
    """Remove ASCII whitespace and return the text as UTF-8 bytes."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _dedup_ordering() -> list[Column]:
    return [F.desc("code_points"), F.asc_nulls_last("doc_id")]


def _find_skewed_fingerprints(keyed_docs: DataFrame) -> DataFrame:
    """Return each skewed `fingerprint` with its number of salt buckets, `parts`.

    A fingerprint is skewed if it exceeds half an average partition by row count or text size. Each measure
    allows at most two such fingerprints per partition, which bounds the result.
    """
    n_half_partitions = 2 * shuffle_partitions(keyed_docs.sparkSession)
    sizes = keyed_docs.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.sum("code_points").alias("size")
    )
    sizes = materialize(sizes, "text-sizes")
    total_rows, total_size = (
        max(total or 0, 1) for total in sizes.agg(F.sum("rows"), F.sum("size")).first()
    )
    fraction = F.greatest(F.col("rows") / total_rows, F.col("size") / total_size)
    n_salt_buckets = F.ceil(
        F.least(fraction * n_half_partitions, F.col("rows") / _MIN_ROWS_PER_PART)
    )
    return sizes.select("fingerprint", n_salt_buckets.alias("parts")).filter(
        "parts > 1"
    )


def _sort_into_runs(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Sort documents into runs of duplicates, with each run's preferred row first and flagged by `leads`.

    Skewed texts are flagged by `split` and salted into several runs across range partitions.
    """
    keyed_docs = docs.select("doc_id", F.col("text").cast("string"), *passthrough_cols)
    keyed_docs = keyed_docs.withColumn(
        "content", normalize_text(F.col("text"))
    ).withColumns(
        {
            "opening": F.substring("content", 1, _SPLITTER_BYTES),
            "fingerprint": F.xxhash64("content"),
            "code_points": F.coalesce(F.length("text"), F.lit(0)),
        }
    )
    partitioned = (
        keyed_docs.drop("content")
        .join(F.broadcast(_find_skewed_fingerprints(keyed_docs)), "fingerprint", "left")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))))
        .repartitionByRange(*_RUN_KEYS)
    )
    # The window uses the range partitioning keys, so it sorts within partitions without another shuffle.
    sort_window = Window.partitionBy(*_RUN_KEYS).orderBy("content", *_dedup_ordering())
    return partitioned.withColumn("content", normalize_text(F.col("text"))).withColumns(
        {
            "leads": ~F.col("content").eqNullSafe(F.lag("content").over(sort_window)),
            "position": F.row_number().over(sort_window),
            "split": F.col("parts").isNotNull(),
        }
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the id retained for its text), `group_size`, `kept` and `text_sha256`."""
    running_window = (
        Window.partitionBy(*_RUN_KEYS)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    leader = F.last(
        F.when(F.col("leads"), F.struct("position", "doc_id")), ignorenulls=True
    ).over(running_window)
    run_id_cols = [*_RUN_KEYS, "leader"]
    runs = (
        _sort_into_runs(docs)
        .withColumns(
            {
                "text_sha256": F.sha2("content", 256),
                "content": F.expr("if(split AND leads, content, NULL)"),
            }
        )
        .withColumn("leader", leader)
        .withColumn("group_size", F.count("*").over(Window.partitionBy(*run_id_cols)))
    )
    runs = materialize(runs.drop("text", "parts", "position"), "runs")

    # Merge salted runs by comparing their leaders' full content, which is cheap because there are few leaders.
    dedup_window = Window.partitionBy("content").orderBy(*_dedup_ordering())
    merged_leaders = runs.filter("split AND leads").select(
        *run_id_cols,
        F.first("doc_id").over(dedup_window).alias("keep_id"),
        F.sum("group_size").over(Window.partitionBy("content")).alias("group_size"),
        (F.row_number().over(dedup_window) == 1).alias("stays"),
    )
    salted = (
        runs.filter("split")
        .drop("group_size")
        .join(F.broadcast(merged_leaders), run_id_cols)
    )
    unsalted = runs.filter("NOT split").withColumns(
        {"keep_id": F.col("leader.doc_id"), "stays": F.lit(True)}
    )
    return unsalted.unionByName(salted).selectExpr(
        "doc_id", "keep_id", "group_size", "leads AND stays AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, carrying all columns through the sort to avoid joining them back."""
    passthrough_cols = [name for name in docs.columns if name != "text"]
    leaders = _sort_into_runs(
        docs, F.struct(*map(quoted, passthrough_cols)).alias("row")
    ).filter("leads")
    leaders = materialize(
        leaders.select("doc_id", "text", "row", "code_points", "split"), "leaders"
    )
    dedup_window = Window.partitionBy(normalize_text(F.col("text"))).orderBy(
        *_dedup_ordering()
    )
    merged = (
        leaders.filter("split")
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
        .drop("rank")
    )
    return (
        leaders.filter("NOT split")
        .unionByName(merged)
        .select("row.*", "text")
        .select(*map(quoted, docs.columns))
    )
