"""Publish the result tables atomically, so that readers never see a mix of tables from different runs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.business import LATEST_MONTH_START
from tillbook.functions.dates import received_before
from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import union_all
from tillbook.operators.sales import Sales
from tillbook.plans.analytics import (
    TOP_PRODUCTS,
    build_results,
    join_once,
    read_results,
)
from tillbook.plans.audit import compare_results, summarise_results
from tillbook.sources import files
from tillbook.sources.targets import FolderTarget, TargetError
from tillbook.sources.workspace import materialize, create_scratch_folder

PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Releases:
    """Releases stored under a folder, versioned from 1. A release is committed by writing its marker file last."""

    spark: SparkSession
    folder: str

    def published(self) -> list[int]:
        """Return the published release versions in ascending order."""
        marker_paths = files.glob(
            self.spark, f"{self._folder_of('*')}/{PUBLISHED_MARKER}"
        )
        return sorted(
            int(path.split("/")[-2].partition("=")[2]) for path in marker_paths
        )

    def latest(self) -> int:
        """Return the latest published version, or 0 if there is none."""
        return max(self.published(), default=0)

    def current(self) -> FolderTarget:
        """Return the target holding the tables of the latest published release."""
        if not (version := self.latest()):
            raise TargetError(f"No release has been published in {self.folder}.")
        return FolderTarget(self._folder_of(version))

    def publish(self, version: int, tables: Mapping[str, DataFrame]) -> list[str]:
        """Publish a release or resume an interrupted one. Returns the names of the tables written by this call."""
        missing = [
            name
            for name in tables
            if not files.is_write_complete(
                self.spark, f"{self._folder_of(version)}/{name}"
            )
        ]
        self.prepare(version, {name: tables[name] for name in missing})
        files.touch(self.spark, f"{self._folder_of(version)}/{PUBLISHED_MARKER}")
        return missing

    def prepare(self, version: int, tables: Mapping[str, DataFrame]) -> None:
        """Stage tables for a release without making them visible to readers."""
        FolderTarget(self._folder_of(version)).replace_all(self.spark, tables)

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Compare two releases; see :func:`compare_results`."""
        targets = (
            FolderTarget(self._folder_of(version))
            for version in (old_version, new_version)
        )
        return compare_results(
            *[read_results(self.spark, target) for target in targets]
        )

    def _folder_of(self, version: int | str) -> str:
        return f"{self.folder}/release={version}"


def publish_results_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_cut_off: datetime = LATEST_MONTH_START,
) -> DataFrame:
    """Simulate an interrupted release and summarise what readers see before and after recovery.

    The first release contains the lines received before the cut-off. The second contains all lines and is interrupted
    after its first table, which is not rewritten on restart. Both releases reuse one join of the source tables.
    """
    releases = Releases(spark, output or create_scratch_folder(spark, "releases"))
    sales = Sales.read(spark, data_dir)
    sales = join_once(sales, filter_columns=["received_at"])

    def summarise_current_release(phase: str) -> DataFrame:
        summary_df = summarise_results(read_results(spark, releases.current()))
        return summary_df.select(
            lit(phase).alias("moment"),
            "result_table",
            "n_rows",
            zero_if_null("total").alias("total"),
        )

    first_version = releases.latest() + 1
    releases.publish(
        first_version, build_results(sales.where_items(received_before(first_cut_off)))
    )
    full_results = build_results(sales)
    releases.prepare(first_version + 1, {TOP_PRODUCTS: full_results[TOP_PRODUCTS]})
    interrupted_summary_df = materialize(summarise_current_release("stopped"))
    releases.publish(first_version + 1, full_results)
    return union_all([interrupted_summary_df, summarise_current_release("restarted")])


def release_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_cut_off: datetime = LATEST_MONTH_START,
) -> DataFrame:
    """Publish two releases and compare them by month to show how late-arriving lines change published results.

    The first release contains the lines received before the cut-off, and the second contains all lines.
    """
    releases = Releases(spark, output or create_scratch_folder(spark, "releases"))
    sales = Sales.read(spark, data_dir)
    first_version = releases.latest() + 1
    releases.publish(
        first_version, build_results(sales.where_items(received_before(first_cut_off)))
    )
    releases.publish(first_version + 1, build_results(sales))
    return releases.changes(first_version, first_version + 1)
