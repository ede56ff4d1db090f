"""Run one corpus report: ``python -m postlens.llm REPORT TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postlens.llm import reports
from postlens.session import build_session
from postlens.sources.files import write_files

_REPORTS = (
    reports.url_verdicts,
    reports.document_languages,
    reports.exact_copies,
    reports.near_copies,
    reports.language_model_scores,
    reports.nearest_vectors,
    reports.token_counts,
    reports.sampled_pieces,
    reports.packed_pieces,
    reports.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report as Parquet, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(
        prog="postlens.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(title="reports", metavar="REPORT", required=True)
    for report in _REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "tables", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_files(args.report(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
