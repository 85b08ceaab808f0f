"""Run a corpus query from the command line: ``python -m tillhouse.llm QUERY CORPUS OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm.queries import QUERIES
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="python -m tillhouse.llm",
        description="Apply one operator to a whole corpus.",
    )
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    queries_by_name[options.query](build_session(), options.corpus).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
