"""Run one of the corpus reports over a corpus folder."""

import argparse
from collections.abc import Sequence

from tagtide.llm.queries import REPORTS
from tagtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="tagtide.llm", description=__doc__)
    parser.add_argument("name", choices=reports)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    args = parser.parse_args(argv)

    result = reports[args.name](build_session(f"tagtide {args.name}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
