"""Command-line interface: ``python -m tillbook``, or ``spark-submit`` with ``tillbook/__main__.py``.

Every command validates its arguments before starting Spark.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.catalog import (
    JOBS,
    STREAMS,
    SettingError,
    parse_settings,
    get_job_settings,
)
from tillbook.operators.sales import Sales
from tillbook.plans import serving
from tillbook.plans.analytics import (
    SALES_FEEDS,
    build_results,
    read_results,
    read_sales_feeds,
)
from tillbook.plans.audit import audit_results, reconcile_results
from tillbook.plans.exports import export_feeds
from tillbook.plans.layout import write_bucketed_tables
from tillbook.plans.releases import Releases
from tillbook.session import build_session
from tillbook.sources.csv_feeds import CRLF, FeedError
from tillbook.sources.targets import (
    PASSWORD_VARIABLE,
    FolderTarget,
    Target,
    TargetError,
    open_target,
)

DATA_HELP = "folder with the raw Parquet tables, or catalog:<database>"
LINE_ENDS = {"crlf": CRLF, "lf": "\n"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (FeedError, SettingError, TargetError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    analytics = add_command("analytics", _analytics)
    analytics.add_argument(
        "--raw",
        required=True,
        help="folder with orders.csv, order_items.csv and products.csv",
    )
    analytics.add_argument(
        "--infer-types", action="store_true", help="infer column types by an extra pass"
    )
    analytics.add_argument(
        "--multi-line",
        nargs="+",
        default=[],
        choices=SALES_FEEDS,
        help="well-formed feeds with line breaks in values",
    )
    analytics.add_argument(
        "--line-end",
        default="crlf",
        choices=LINE_ENDS,
        help="line end of the multi-line feeds",
    )
    analytics.add_argument(
        "--stand-in-stores",
        type=_positive_int,
        metavar="N",
        help="look for outliers in N random stores, not the real ones",
    )
    analytics.add_argument(
        "--release",
        type=_positive_int,
        metavar="N",
        help="publish the tables together as release N, or finish it",
    )
    _add_target_arguments(analytics, required=True)

    audit = add_command("audit", _audit)
    audit.add_argument(
        "--released",
        action="store_true",
        help="audit the latest release and show what it changed",
    )
    _add_target_arguments(audit, required=True)

    serve = add_command("serve", _serve)
    serve.add_argument("--data", required=True, help=DATA_HELP)
    _add_target_arguments(serve, required=True)

    export = add_command("export", _export)
    export.add_argument("--data", required=True, help=DATA_HELP)
    export.add_argument(
        "--destination", required=True, help="folder or bucket to write to"
    )
    export.add_argument("--prefix", default="", help="folder below the destination")

    layout = add_command("layout", _layout)
    layout.add_argument(
        "--data", required=True, help="folder with the raw Parquet tables"
    )
    layout.add_argument(
        "--database", required=True, help="catalog database to store them in"
    )
    layout.add_argument(
        "--buckets",
        type=_positive_int,
        required=True,
        help="about one for every 500 MB of order lines",
    )

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run.add_argument("--data", required=True, help=DATA_HELP)
    run.add_argument(
        "--output",
        help="folder for the tables that the job itself stores; scratch space by default",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="see the describe command",
    )
    _add_target_arguments(run, required=False)

    follow = add_command("follow", _follow)
    follow.add_argument("job", choices=STREAMS, metavar="job", help=", ".join(STREAMS))
    follow.add_argument(
        "--landing",
        required=True,
        help="folder in which <table>/<delivery>/*.parquet arrive",
    )
    follow.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    follow.add_argument(
        "--data", help=f"{DATA_HELP}, for a job that looks up orders, products or lines"
    )
    follow.add_argument(
        "--every",
        help="time between batches, such as '1 hour'; without it, stop when all is read",
    )
    follow.add_argument(
        "--max-files", type=_positive_int, help="most files in one batch"
    )

    add_command("list", _list)
    add_command("describe", _describe).add_argument("job", choices=JOBS, metavar="job")
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _add_target_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--target",
        required=required,
        help=f"folder, or JDBC address whose password is in {PASSWORD_VARIABLE}",
    )
    parser.add_argument(
        "--jdbc-class",
        help="class of the database connector, such as com.mysql.cj.jdbc.Driver",
    )
    parser.add_argument("--user", help="database user")
    parser.add_argument(
        "--connections",
        type=_positive_int,
        default=8,
        help="most database connections to use at once",
    )


def _build_target(args: argparse.Namespace, holds_releases: bool = False) -> Target:
    target = open_target(args.target, args.user, args.connections, args.jdbc_class)
    if holds_releases and not isinstance(target, FolderTarget):
        raise TargetError("Releases are kept in a folder, not in a database.")
    return target


def _analytics(args: argparse.Namespace) -> None:
    """Rebuild the three result tables from the raw CSV feeds."""
    target = _build_target(args, holds_releases=bool(args.release))
    spark = build_session()
    releases = Releases(spark, args.target)
    if args.release and args.release in releases.published():
        raise TargetError(
            f"Release {args.release} is already published in {args.target}. Choose a new number."
        )
    sales, files_df = read_sales_feeds(
        spark, args.raw, args.infer_types, args.multi_line, LINE_ENDS[args.line_end]
    )
    _report_skipped(files_df)
    tables = build_results(sales, args.stand_in_stores)
    if args.release:
        releases.publish(args.release, tables)
    else:
        target.replace_all(spark, tables)


def _report_skipped(files_df: DataFrame) -> None:
    """Report skipped files on stderr, and raise ``FeedError`` if every file of a feed was skipped."""
    for skipped in files_df.filter(~col("is_read")).toLocalIterator():
        print(
            f"tillbook: skipped {skipped.file}, which begins with {skipped.first_line!r}",
            file=sys.stderr,
        )
    if (
        unread := files_df.groupBy("feed")
        .agg(F.max("is_read").alias("is_read"))
        .filter(~col("is_read"))
        .first()
    ):
        raise FeedError(
            f"No file of the feed {unread.feed} has its header. Try --infer-types if columns have moved."
        )


def _audit(args: argparse.Namespace) -> None:
    """Preview and summarise the published result tables, and fail if they do not reconcile."""
    target = _build_target(args, holds_releases=args.released)
    spark = build_session()
    if args.released:
        releases = Releases(spark, args.target)
        target = releases.current()
        if len(release_ids := releases.published()) > 1:
            releases.changes(*release_ids[-2:]).orderBy(
                "month", "result_table", ascending=False
            ).show(truncate=False)
    audit_results(spark, target).show(truncate=False)
    if (
        months := reconcile_results(read_results(spark, target))
        .filter("NOT agrees")
        .select("month")
        .collect()
    ):
        raise TargetError(
            f"The result tables disagree about {', '.join(sorted(str(row.month) for row in months))}."
        )


def _serve(args: argparse.Namespace) -> None:
    """Create the three serving tables if they do not exist, and overwrite their rows."""
    target = _build_target(args)
    sales = Sales.read(build_session(), args.data)
    serving.serve_all(sales, target)


def _export(args: argparse.Namespace) -> None:
    """Export the five raw tables as CSV feeds."""
    print(export_feeds(build_session(), args.data, args.destination, args.prefix))


def _layout(args: argparse.Namespace) -> None:
    """Write the raw tables to a catalog database, bucketed so that order lines and orders join without a shuffle."""
    print(
        write_bucketed_tables(build_session(), args.data, args.database, args.buckets)
    )


def _run(args: argparse.Namespace) -> None:
    """Run a job and write its result to the target, or show the first rows if no target is given."""
    job = JOBS[args.job]
    target = args.target and _build_target(args)
    settings = parse_settings(job, args.set)
    if args.output:
        if "output" not in inspect.signature(job).parameters:
            raise SettingError(
                f"{args.job} stores no tables of its own; use --target to keep its result."
            )
        settings["output"] = args.output
    result_df = job(build_session(), args.data, **settings)
    if target:
        target.replace(args.job, result_df)
    else:
        result_df.show(truncate=40)


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming job on a landing area, resuming from its checkpoint."""
    job_class = STREAMS[args.job]
    job_kwargs = {"folder": args.output}
    if "data_dir" in inspect.signature(job_class).parameters:
        if not args.data:
            raise SettingError(f"{args.job} needs --data.")
        job_kwargs["data_dir"] = args.data
    job_class(build_session(), **job_kwargs).start(
        args.landing, args.every, args.max_files
    ).awaitTermination()


def _list(args: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Describe a job and list its settings with their defaults."""
    print(inspect.getdoc(JOBS[args.job]), end="\n\n")
    for name, setting in get_job_settings(JOBS[args.job]).items():
        values = (
            setting.default if isinstance(setting.default, tuple) else [setting.default]
        )
        print(f"--set '{name}={','.join(map(str, values))}'")
