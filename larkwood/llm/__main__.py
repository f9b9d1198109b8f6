"""Run a named corpus query on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larkwood.llm import queries
from larkwood.session import start_session
from larkwood.sources.stored import save_table


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in `larkwood.llm.queries`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "tables"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, save its result and show the first rows."""
    registry = get_query_registry()
    parser = argparse.ArgumentParser(
        prog="python -m larkwood.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=registry, metavar="name", help="one of the queries below"
    )
    parser.add_argument("tables", help="folder that holds <table>.parquet")
    parser.add_argument("output", help="folder in which to store the result")
    args = parser.parse_args(argv)
    result = registry[args.name](start_session(f"larkwood {args.name}"), args.tables)
    save_table(result, args.output).show()


if __name__ == "__main__":
    main()
