"""Run one corpus operator over a data folder, and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rosterlake.llm import queries
from rosterlake.registry import get_public_functions
from rosterlake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the requested report, creating a Spark session if none is given."""
    reports = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="python -m rosterlake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:<24} {report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of those below"
    )
    parser.add_argument("data_dir")
    parser.add_argument("path", help="where the report goes; must not exist yet")
    args = parser.parse_args(argv)
    report = reports[args.report](spark or build_session(), args.data_dir)
    report.write.parquet(args.path)


if __name__ == "__main__":
    main()
