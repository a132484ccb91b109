"""Run one corpus operator on a data directory: `python -m txnrisk.llm NAME DATA [--output FOLDER]`."""

import argparse

from txnrisk.llm import queries
from txnrisk.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.language_predictions,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.license_scan,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.embedding_duplicates,
        queries.sentence_piece_ids,
        queries.packed_sequences,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="txnrisk.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "data", help="folder with documents, labels, embeddings and pages as Parquet"
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    options = parser.parse_args()
    result = QUERIES[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)
