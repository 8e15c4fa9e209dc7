"""Command-line interface: `python -m clickrefine.llm --help`."""

import argparse
from collections.abc import Sequence

from clickrefine.llm import queries
from clickrefine.scratch import temporary_stages
from clickrefine.session import build_session

REPORTS = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.document_languages,
        queries.toxicity_scores,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.bpe_round_trip,
        queries.token_counts,
        queries.packed_pieces,
        queries.nearest_vectors,
    )
}


@temporary_stages()
def main(argv: Sequence[str] | None = None) -> None:
    """Run a report on the tables in a data directory and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        prog="clickrefine.llm",
        description=main.__doc__,
        epilog="names:\n"
        + "\n".join(f"  {name}: {query.__doc__}" for name, query in REPORTS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=REPORTS, metavar="name")
    parser.add_argument(
        "data_dir",
        help="folder that holds documents.parquet, labels.parquet or embeddings.parquet",
    )
    parser.add_argument("output", help="folder to create")
    arguments = parser.parse_args(argv)
    REPORTS[arguments.name](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
