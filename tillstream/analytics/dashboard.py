"""Compute the dashboard's panels. Only the small final results are collected to the driver.

Unlike silver, the dashboard ignores NaN amounts, reports empty sums as 0 and excludes null
categories and statuses from the bar and pie charts.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.analytics.report import latest_windows, print_table
from tillstream.functions.money import (
    format_dollars,
    finite_or_null,
    is_finite,
    sum_or_zero,
    nan_to_null,
)
from tillstream.functions.times import format_timestamp
from tillstream.operators.frames import map_concurrently, materialize, union_all
from tillstream.operators.ranking import with_global_row_number, top_rows
from tillstream.sources.tables import Transform, Table, TableConflictError

MAX_HISTOGRAM_BINS = 30
DISPLAYED_WINDOWS = 30
RECENT_ORDER_CHOICES = range(5, 101)
DEFAULT_RECENT_ORDERS = 20

_ADDITIVE_COLUMNS = ("orders", "revenue", "priced_orders")
_KPI_COLUMNS = ["total_revenue", "total_orders", "avg_order_value", "active_categories"]

# Each panel's heading, followed by the sort columns used when printing it.
_PANEL_DISPLAY_SPECS = {
    "kpis": ["Headline figures"],
    "categories": ["Revenue per category", "position"],
    "timeline": ["Revenue per minute", "window_start"],
    "statuses": ["Orders per status", "position"],
    "histogram": ["Orders per value range", "category", "bin_start"],
    "windows": ["Newest silver windows", "position"],
    "recent": ["Newest orders", "position"],
}

# Opens the table for a panel, given its name and schema.
TableOpener = Callable[[str, StructType], Table]


@dataclass(frozen=True)
class Dashboard:
    """All panels, computed from one committed snapshot each of bronze and silver."""

    kpis: DataFrame
    categories: DataFrame
    timeline: DataFrame
    statuses: DataFrame
    histogram: DataFrame
    windows: DataFrame
    recent: DataFrame

    def panels(self) -> dict[str, DataFrame]:
        return dict(vars(self))

    def show(self, minutes: int | None = None) -> None:
        """Print every panel in full, optionally limiting the timeline to the latest `minutes` with orders."""
        timeline_df = (
            self.timeline
            if minutes is None
            else self.timeline.orderBy(F.desc("window_start")).limit(minutes)
        )
        for name, df in (self.panels() | {"timeline": timeline_df}).items():
            heading, *sort_cols = _PANEL_DISPLAY_SPECS[name]
            print_table(heading, df.orderBy(*sort_cols) if sort_cols else df)

    def export(self, open_table: TableOpener) -> "Dashboard":
        """Overwrite each panel's table with a new version and return a dashboard backed by those tables."""

        def write_panel(df: DataFrame, name: str) -> DataFrame:
            table = open_table(name, df.schema)
            table.overwrite(df)
            return table.read()

        panels = self.panels()
        return Dashboard(
            *map_concurrently(write_panel, list(panels.values()), panels.keys())
        )

    def chart_series(self) -> DataFrame:
        """Return the KPIs and the bar, pie and line chart data as (panel, label, value) rows."""
        kpis_df = self.kpis.select(
            *(F.col(name).cast("double") for name in _KPI_COLUMNS)
        )
        minute_label = F.regexp_replace(
            format_timestamp("window_start"), r"T(\d\d:\d\d).*", " $1"
        )
        series = {
            "kpi": kpis_df.unpivot([], _KPI_COLUMNS, "label", "value"),
            "category": self.categories.select("category", "total_revenue"),
            "status": self.statuses.select("status", F.col("orders").cast("double")),
            "timeline": self.timeline.select(minute_label, "total_revenue"),
        }
        return union_all(
            series_df.toDF("label", "value").select(F.lit(panel).alias("panel"), "*")
            for panel, series_df in series.items()
        )


@dataclass
class _IncrementalSummary:
    """A small summary of one table version. `digest` summarizes rows; `merge` reduces the union of two summaries."""

    table: Table
    digest: Transform
    merge: Transform
    version: int | None = None
    rows: DataFrame | None = None

    def advanced_to(self, version: int) -> DataFrame:
        if version < 0:
            return self.digest(self.table.read().limit(0))
        if self.rows is not None:
            # Fall back to a full read if rows were replaced, e.g. by a repair.
            with suppress(TableConflictError):
                appended_df = self.table.appended(self.version, version).drop("version")
                return self.merge(union_all([self.rows, self.digest(appended_df)]))
        return self.digest(self.table.read(version))


def build_dashboard(
    bronze: Table, silver: Table, recent_count: int = DEFAULT_RECENT_ORDERS
) -> Dashboard:
    """Build every panel. A table that doesn't exist yet gives empty panels and zero totals."""
    return next(iter_dashboards(bronze, silver, recent_count))


def iter_dashboards(
    bronze: Table,
    silver: Table,
    recent_count: int = DEFAULT_RECENT_ORDERS,
    export_to: TableOpener | None = None,
) -> Iterator[Dashboard]:
    """Yield up-to-date dashboards indefinitely. After the initial load, appended rows are read incrementally."""

    def get_latest_orders(orders_df: DataFrame) -> DataFrame:
        return recent_orders(orders_df, recent_count)

    def get_latest_windows(windows_df: DataFrame) -> DataFrame:
        return latest_windows(windows_df, DISPLAYED_WINDOWS).drop("position")

    summaries = [
        _IncrementalSummary(bronze, _totals_by_dollar, _merge_totals),
        _IncrementalSummary(bronze, get_latest_orders, get_latest_orders),
        _IncrementalSummary(silver, _minute_revenue, _merge_minute_revenue),
        _IncrementalSummary(silver, get_latest_windows, get_latest_windows),
    ]
    while True:
        versions = {table: table.latest_version() for table in (bronze, silver)}
        if stale := [
            summary
            for summary in summaries
            if summary.version != versions[summary.table]
        ]:
            refreshed = map_concurrently(
                materialize,
                [summary.advanced_to(versions[summary.table]) for summary in stale],
            )
            for summary, df in zip(stale, refreshed, strict=True):
                summary.version, summary.rows = versions[summary.table], df
            totals, recent_df, timeline_df, windows_df = (
                summary.rows for summary in summaries
            )
            dashboard = Dashboard(
                kpis=kpi_summary(totals),
                categories=revenue_by_category(totals),
                timeline=timeline_df,
                statuses=status_counts(totals),
                histogram=amount_histogram(
                    totals.withColumnRenamed("dollars", "amount"),
                    totals,
                    F.col("orders"),
                ),
                windows=latest_windows_display(windows_df),
                recent=recent_df,
            )
            dashboard = dashboard.export(export_to) if export_to else dashboard
        yield dashboard


def order_totals(bronze: DataFrame, *group_cols: str) -> DataFrame:
    """Compute partial aggregates that can be rolled up, so one scan of bronze serves several panels."""
    return bronze.groupBy(*group_cols).agg(
        F.count("*").alias("orders"),
        F.sum(nan_to_null("amount")).alias("revenue"),
        F.count(nan_to_null("amount")).alias("priced_orders"),
        F.min(finite_or_null("amount")).alias("least_amount"),
        F.max(finite_or_null("amount")).alias("greatest_amount"),
    )


def compute_kpis(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute revenue, order count, average order value and active categories from `order_totals` by category."""
    return (
        totals.groupBy(*group_cols)
        .agg(
            sum_or_zero("revenue"),
            sum_or_zero("orders"),
            F.try_divide(F.sum("revenue"), F.sum("priced_orders")),
            F.count_distinct("category"),
        )
        .toDF(*group_cols, *_KPI_COLUMNS)
    )


def compute_kpis_by_version(bronze: Table, latest: int | None = None) -> DataFrame:
    """Return the `compute_kpis` metrics as of each bronze version, optionally only the last `latest` versions.

    Every row is read once: the KPIs are derived from running totals of the rows each version appended.
    """
    end = bronze.latest_version()
    start = 0 if latest is None else max(end - latest + 1, 0)
    orders_df = (
        bronze.read(start) if start <= end else bronze.read().limit(0)
    ).withColumn("version", F.lit(start))
    if start < end:
        orders_df = union_all([orders_df, bronze.appended(start, end)])
    is_first_seen = F.isnotnull("category") & (
        F.col("version") == F.min("version").over(Window.partitionBy("category"))
    )
    totals = order_totals(orders_df, "version", "category").withColumn(
        "categories", is_first_seen.cast("long")
    )
    # Include an output row for every version, even those that added no rows.
    versions_df = orders_df.sparkSession.range(start, end + 1).toDF("version")
    sum_cols = _ADDITIVE_COLUMNS + ("categories",)
    sum_exprs = (sum_or_zero(name).alias(name) for name in sum_cols)
    increments_df = union_all([totals, versions_df]).groupBy("version").agg(*sum_exprs)
    order_count, revenue, priced_count, category_count = (
        F.sum(name).over(Window.orderBy("version")) for name in sum_cols
    )
    kpis_df = increments_df.select(
        "version",
        order_count,
        revenue,
        F.try_divide(revenue, priced_count),
        category_count,
    )
    return kpis_df.toDF(
        "version",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "active_categories",
    )


def kpi_summary(totals: DataFrame) -> DataFrame:
    """Return the `compute_kpis` metrics with formatted text columns for the KPI tiles."""
    return compute_kpis(totals).withColumns(
        {
            "revenue_text": format_dollars("total_revenue"),
            "orders_text": F.format_string("%,d", "total_orders"),
            "avg_text": format_dollars("avg_order_value", commas=False),
        }
    )


def revenue_by_category(totals: DataFrame) -> DataFrame:
    """Rank categories by ascending revenue for the bar chart, given `order_totals` by category."""
    non_null_df = totals.filter(F.col("category").isNotNull())
    revenue_df = non_null_df.groupBy("category").agg(
        sum_or_zero("revenue").alias("total_revenue")
    )
    return with_global_row_number(
        revenue_df, [F.asc("total_revenue"), F.asc("category")]
    )


def status_counts(totals: DataFrame) -> DataFrame:
    """Rank statuses by descending order count for the pie chart, given `order_totals` by status."""
    non_null_df = totals.filter(F.col("status").isNotNull())
    counts_df = non_null_df.groupBy("status").agg(F.sum("orders").alias("orders"))
    ranked_df = with_global_row_number(counts_df, [F.desc("orders"), F.asc("status")])
    share = F.col("orders") / ranked_df.agg(F.sum("orders")).scalar()
    return ranked_df.select("status", "orders", share.alias("share"), "position")


def revenue_over_time(silver: DataFrame) -> DataFrame:
    """Sum revenue per minute across categories for the line chart, ignoring NaN values."""
    return _minute_revenue(silver).orderBy("window_start")


def amount_histogram(
    bronze: DataFrame, totals: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Count orders per category and amount bin, with each row counting as `weight` orders.

    `order_totals` by category supplies the amount range shared by all categories.
    """
    has_category = F.col("category").isNotNull()
    low, high = (
        totals.filter(has_category)
        .agg(F.min("least_amount"), F.max("greatest_amount"))
        .first()
    )
    width = 1.0 if low is None else bin_width(low, high)
    bins_df = (
        bronze.filter(has_category & is_finite("amount"))
        .groupBy("category", _floor(F.col("amount") / width).alias("bin"))
        .agg(F.sum(F.lit(weight)).alias("orders"))
    )
    start = F.col("bin") * width
    end = (F.col("bin") + 1) * width
    return bins_df.select(
        "category", start.alias("bin_start"), end.alias("bin_end"), "orders"
    )


def bin_width(low: float, high: float, max_bins: int = MAX_HISTOGRAM_BINS) -> float:
    """Return the smallest of 1, 2, 5, 10, 20, ... whose multiples split [low, high] into at most `max_bins` bins."""
    widths = (
        float(digit * 10**power) for power in itertools.count() for digit in (1, 2, 5)
    )
    return next(
        w for w in widths if math.floor(high / w) - math.floor(low / w) < max_bins
    )


def latest_windows_display(silver: DataFrame) -> DataFrame:
    """Return the latest silver rows with monetary columns formatted as dollar strings."""
    money_cols = ("total_revenue", "avg_order_value", "max_order_value")
    return latest_windows(silver, DISPLAYED_WINDOWS).withColumns(
        {name: format_dollars(name) for name in money_cols}
    )


def recent_orders(bronze: DataFrame, limit: int = DEFAULT_RECENT_ORDERS) -> DataFrame:
    """Return the latest orders by event time, breaking ties on the other displayed columns."""
    if limit not in RECENT_ORDER_CHOICES:
        min_limit = RECENT_ORDER_CHOICES[0]
        max_limit = RECENT_ORDER_CHOICES[-1]
        raise ValueError(
            f"the number of recent orders must be from {min_limit} to {max_limit}, not {limit}"
        )
    detail_cols = ["order_id", "product", "category", "amount", "quantity", "status"]
    sort_cols = [F.desc_nulls_last("event_time"), *map(F.asc_nulls_last, detail_cols)]
    latest_df = top_rows(bronze.select(*detail_cols, "event_time"), sort_cols, limit)
    return latest_df.select("position", *detail_cols, "event_time")


def _totals_by_dollar(bronze: DataFrame) -> DataFrame:
    """Aggregate orders by category, status and whole-dollar amount.

    Histogram bin edges are whole dollars, so these totals can be rolled up to any bin width.
    """
    return order_totals(
        bronze.withColumn("dollars", _floor(finite_or_null("amount"))),
        "category",
        "status",
        "dollars",
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    min_max_exprs = F.min("least_amount").alias("least_amount"), F.max(
        "greatest_amount"
    ).alias("greatest_amount")
    sum_exprs = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    return totals.groupBy("category", "status", "dollars").agg(
        *sum_exprs, *min_max_exprs
    )


def _minute_revenue(silver: DataFrame) -> DataFrame:
    return silver.groupBy("window_start").agg(
        sum_or_zero(nan_to_null("total_revenue")).alias("total_revenue")
    )


def _merge_minute_revenue(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy("window_start").agg(
        F.sum("total_revenue").alias("total_revenue")
    )


def _floor(value: Column) -> Column:
    """Return the floor as a double. Spark's `floor` returns a long, which overflows for very large values."""
    return F.when(F.abs(value) < 2.0**52, F.floor(value).cast("double")).otherwise(
        value
    )
