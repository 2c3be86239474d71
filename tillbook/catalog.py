"""Registry of jobs by name, with their settings and the reference SQL for their results."""

import inspect
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from importlib import resources

from pyspark.sql import DataFrame

from tillbook import ingest, models, plans, quality, reports, streaming
from tillbook.streaming import (
    arrivals,
    corrections,
    dedup,
    landing,
    live_reports,
    matching,
)
from tillbook.streaming.job import StreamingJob

Job = Callable[..., DataFrame]

PACKAGES = (reports, quality, ingest, plans, streaming, models)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

# Classes that implement the streaming jobs. They can also run continuously against a landing zone.
STREAMS: dict[str, type[StreamingJob]] = {
    "stream_arrival_monitor": arrivals.ArrivalMonitor,
    "stream_csv_landing": landing.OrderFileIntake,
    "stream_item_corrections": corrections.LiveCorrections,
    "stream_item_dedup": dedup.LineDeduplication,
    "stream_monthly_kpis": live_reports.LiveCategoryKpis,
    "stream_order_item_match": matching.OrderLineMatching,
    "stream_outlier_alerts": live_reports.LiveOutlierAlerts,
    "stream_top_products": live_reports.LiveTopProducts,
}

# String parsers for setting values, keyed by type annotation.
PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[int]: lambda text: tuple(map(int, text.split(","))),
    Sequence[str]: lambda text: tuple(text.split(",")),
}

# Streaming jobs whose final output must exactly match that of a batch job.
BATCH_EQUIVALENTS = {
    "stream_item_corrections": "merge_item_corrections",
    "stream_top_products": "top_products_daily",
}


class SettingError(ValueError):
    """Raised when a job setting is unknown or invalid. The message is user-facing."""


def get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's configurable parameters, such as thresholds and dates, excluding the session and paths."""
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "data_dir", "output")
    }


def parse_settings(job: Job, assignments: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments, using the job's type annotations."""
    parameters, settings = get_job_settings(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise SettingError(
                f"{job.__name__} has no setting {name}. It has: {', '.join(parameters) or 'none'}."
            )
        try:
            settings[name] = PARSERS[parameters[name].annotation](raw_value)
        except (ArithmeticError, ValueError) as error:
            raise SettingError(
                f"{name} cannot be '{raw_value}'; its default is {parameters[name].default}."
            ) from error
    return settings


def equivalent_sql(job_name: str) -> str | None:
    """Return DuckDB SQL that computes a job's result from the raw tables, or None if it has no SQL equivalent.

    The queries favour readability over scalability, and one may include another as ``({name})``.
    The tests validate every job against its reference query.
    """
    file_name = f"{BATCH_EQUIVALENTS.get(job_name, job_name)}.sql"
    candidates = (resources.files(package) / "sql" / file_name for package in PACKAGES)
    sql = next(
        (file.read_text(encoding="utf-8") for file in candidates if file.is_file()),
        None,
    )
    return sql and re.sub(
        r"(?<=\()\{(\w+)\}(?=\))", lambda match: equivalent_sql(match[1]), sql
    )
