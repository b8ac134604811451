"""Command-line entry point for the corpus jobs."""

from repocensus import cli
from repocensus.llm import queries

cli.main(
    parser=cli.build_parser(
        {name: getattr(queries, name) for name in queries.__all__}, "repocensus.llm"
    )
)
