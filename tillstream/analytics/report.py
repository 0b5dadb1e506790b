"""The batch report over the stored bronze and silver tables."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.frames import materialize, quoted_col, union_all
from tillstream.operators.ranking import (
    with_global_row_number,
    top_rows,
    top_rows_per_group,
)
from tillstream.sources.tables import Table

SAMPLE_ROWS = 10
REPORTED_WINDOWS = 20
REPORTED_VERSIONS = 5

_PAGE_ROWS = 1000
_CONTROL_CHARACTERS = {code: repr(chr(code))[1:-1] for code in range(32)}

_WINDOW_COLUMNS = [
    "window_start",
    "window_end",
    "category",
    "total_revenue",
    "orders",
    "avg_order_value",
    "max_order_value",
    "total_units_sold",
]

# Maps each section to its printed heading and the columns it populates.
_SECTIONS = {
    "bronze_count": ("Orders in bronze", ["orders"]),
    "category_rollup": (
        "All-time revenue",
        ["category", "total_revenue", "orders", "avg_order_value"],
    ),
    "latest_windows": ("Newest silver windows", _WINDOW_COLUMNS),
}


def order_count(bronze: DataFrame) -> DataFrame:
    return bronze.agg(F.count("*").alias("orders"))


def category_rollup(silver: DataFrame) -> DataFrame:
    """Return all-time metrics per category, ranked by descending revenue.

    `avg_order_value` is the unweighted mean of the window averages, so every minute counts equally
    regardless of order volume. It is not revenue divided by orders.
    """
    categories = silver.groupBy("category").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").alias("total_orders"),
        F.avg("avg_order_value").alias("avg_order_value"),
    )
    return with_global_row_number(
        categories, [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")]
    )


def latest_windows(silver: DataFrame, limit: int = REPORTED_WINDOWS) -> DataFrame:
    """Return the latest `limit` silver rows across all categories."""
    latest = top_rows(
        silver, [F.desc("window_start"), F.asc_nulls_last("category")], limit
    )
    return latest.select("position", *silver.columns)


def latest_window_per_category(silver: DataFrame) -> DataFrame:
    """Return the latest silver row for each category, regardless of age."""
    return top_rows_per_group(silver, "category", [F.desc("window_start")], 1).drop(
        "position"
    )


def report_sections(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the report's metrics as one DataFrame keyed by `section` and `position`."""
    sections = {
        "bronze_count": order_count(bronze).withColumn("position", F.lit(1)),
        "category_rollup": category_rollup(silver).withColumnRenamed(
            "total_orders", "orders"
        ),
        "latest_windows": latest_windows(silver).withColumnRenamed(
            "order_count", "orders"
        ),
    }
    combined = union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return combined.select("section", "position", *_WINDOW_COLUMNS)


def print_report(bronze: Table, silver: Table) -> DataFrame:
    """Print sample bronze rows, the `report_sections` and bronze's version history; return the sections."""
    orders = bronze.read()
    sections = materialize(report_sections(orders, silver.read()))
    print_table("Some bronze rows", orders.limit(SAMPLE_ROWS))
    for name, (heading, columns) in _SECTIONS.items():
        print_table(
            heading,
            sections.filter(F.col("section") == name)
            .orderBy("position")
            .select(*columns),
        )
    print_table("Latest bronze versions", bronze.history(REPORTED_VERSIONS))
    return sections


def print_table(heading: str, df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time and aligning columns per page."""
    print(f"\n{heading}")
    string_df = df.select(
        *(
            F.coalesce(quoted_col(name).cast("string"), F.lit("NULL"))
            for name in df.columns
        )
    )
    rows = (
        [text.translate(_CONTROL_CHARACTERS) for text in row]
        for row in string_df.toLocalIterator()
    )
    page = list(islice(rows, _PAGE_ROWS))
    if not page:
        print("Nothing to show yet")
    while page:
        widths = [
            max(map(len, column)) for column in zip(df.columns, *page, strict=True)
        ]
        for cells in (df.columns, ["-" * width for width in widths], *page):
            print(
                "".join(
                    f"|{cell:{width}} "
                    for cell, width in zip(cells, widths, strict=True)
                )
                + "|"
            )
        page = list(islice(rows, _PAGE_ROWS))
