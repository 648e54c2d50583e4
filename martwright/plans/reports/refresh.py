"""Refresh all reports for an initiative.

A view ``vw_<x>`` defines a report. Its rows are stored in the table ``rpt_<x>``, and that table's rows in
the materialized copy ``mv_<x>``. An initiative's views are those whose ``<x>`` starts with its prefix.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from martwright.sources.tables import (
    SchemaMismatchError,
    copy_table,
    create_table_if_absent,
    quote_name,
    read_table,
    insert_overwrite_table,
)

VIEW_PREFIX = "vw_"
REPORT_PREFIX = "rpt_"
COPY_PREFIX = "mv_"
REFRESHED = "refreshed"
FAILED = "failed"
SKIPPED = "skipped"
NO_MATCH = "no_match"

# The only key in the JSON error payload. Schedulers depend on this exact string.
ERROR_KEY = "Error:"

_REFRESH_EXCEPTIONS = (SchemaMismatchError, PySparkException, Py4JJavaError)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ViewRefreshResult:
    """Result of refreshing one view. On failure, ``error`` holds the cause as a JSON object."""

    view: str
    status: str
    error: str | None = None

    @property
    def report(self) -> str:
        return REPORT_PREFIX + self.view.removeprefix(VIEW_PREFIX)

    @property
    def copy(self) -> str:
        return COPY_PREFIX + self.view.removeprefix(VIEW_PREFIX)


@dataclass(frozen=True)
class RefreshResult:
    """Per-view results in processing order, and the ``error`` that aborted the refresh, if any."""

    views: tuple[ViewRefreshResult, ...]
    error: str | None = None

    @property
    def status(self) -> str:
        """Overall status: 'failed', 'no_match', or 'refreshed' if every matching view succeeded."""
        if self.error:
            return FAILED
        return REFRESHED if self.views else NO_MATCH


def find_report_views(
    spark: SparkSession, namespace: str, prefix: str | None
) -> list[str]:
    """Return an initiative's sorted view names. The prefix is literal and case-insensitive; None matches nothing."""
    if prefix is None:
        return []
    views = spark.sql(f"SHOW VIEWS IN {quote_name(namespace)}").collect()
    names = (view.viewName.lower() for view in views if not view.isTemporary)
    return sorted(
        name for name in names if name.startswith(VIEW_PREFIX + prefix.lower())
    )


def refresh_reports(
    spark: SparkSession, namespace: str, prefix: str | None
) -> RefreshResult:
    """Reload the report table and materialized copy for each of an initiative's views, in name order.

    An existing report keeps its schema, and columns are matched by position. The first error aborts the
    refresh and is returned, not raised: earlier reports stay refreshed, while failed and skipped ones
    keep their old rows. An error while listing the views is returned the same way.
    """
    try:
        views = find_report_views(spark, namespace, prefix)
    except _REFRESH_EXCEPTIONS as error:
        return RefreshResult((), _report_error(namespace, error))
    results: list[ViewRefreshResult] = []
    for view in views:
        aborted = results and results[-1].status != REFRESHED
        results.append(
            ViewRefreshResult(view, SKIPPED)
            if aborted
            else _refresh_view(spark, namespace, view)
        )
    return RefreshResult(
        tuple(results), next((result.error for result in results if result.error), None)
    )


def _refresh_view(spark: SparkSession, namespace: str, view: str) -> ViewRefreshResult:
    success = ViewRefreshResult(view, REFRESHED)
    report_table = f"{namespace}.{success.report}"
    try:
        view_df = read_table(spark, f"{namespace}.{view}")
        if not create_table_if_absent(view_df, report_table):
            insert_overwrite_table(view_df, report_table)
        copy_table(spark, report_table, f"{namespace}.{success.copy}")
    except _REFRESH_EXCEPTIONS as error:
        return ViewRefreshResult(
            view, FAILED, _report_error(f"{namespace}.{view}", error)
        )
    return success


def _report_error(object_name: str, error: Exception) -> str:
    _log.warning("Refreshing %s failed: %s", object_name, error)
    return json.dumps({ERROR_KEY: str(error) or repr(error)})
