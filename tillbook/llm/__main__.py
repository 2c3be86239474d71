"""Command-line interface for the corpus jobs: ``python -m tillbook.llm <job> --data <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from tillbook.llm.jobs import JOBS
from tillbook.session import build_session
from tillbook.sources.targets import FolderTarget


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to the target, or show the first rows if no target is given."""
    settings = vars(_build_parser().parse_args(argv))
    job_name, data_dir, target = (
        settings.pop(key) for key in ("job", "data", "target")
    )
    result_df = JOBS[job_name](build_session(), data_dir, **settings)
    if target:
        FolderTarget(target).replace(job_name, result_df)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder with the Parquet tables"
        )
        subparser.add_argument("--target", help="folder to store the result in")
        _, _, *settings = inspect.signature(job).parameters.values()
        for setting in settings:
            arg_type = (
                _parse_weights
                if setting.name == "weights"
                else int if setting.annotation is int else str
            )
            subparser.add_argument(
                f"--{setting.name.replace('_', '-')}",
                type=arg_type,
                default=setting.default,
            )
    return parser


def _parse_weights(text: str) -> dict[str, float]:
    """Parse source weights in the form ``web=0.7,books=0.3``."""
    pairs = (pair.rpartition("=") for pair in text.split(","))
    return {source: float(weight) for source, _, weight in pairs}


if __name__ == "__main__":
    main()
