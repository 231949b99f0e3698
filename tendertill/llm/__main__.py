"""Run one of the corpus queries on a folder of tables, and store its whole result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tendertill.llm import queries
from tendertill.session import build_session


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the query specified on the command line."""
    available_queries = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="python -m tendertill.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="such as local[*]; leave out under spark-submit"
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "tables", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(arguments)
    result = available_queries[args.query](
        spark or build_session(args.master), args.tables
    )
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
