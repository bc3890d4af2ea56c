"""Run one corpus query on a data folder and store its result as Parquet."""

import argparse

from trendlake.llm import queries
from trendlake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.rule_verdicts,
        queries.document_quality,
        queries.document_licenses,
        queries.document_likelihoods,
        queries.near_duplicate_documents,
        queries.near_duplicate_vectors,
        queries.sampled_segmentations,
        queries.packed_pieces,
        queries.page_archive,
        queries.repaired_conversations,
        queries.hard_negatives,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m trendlake.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
