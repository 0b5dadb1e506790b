"""Revenue and order volume over time and by dimension. Revenue includes only finite amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import (
    HALF_CENT,
    finite_or_null,
    finite_sum,
    is_finite,
    revenue_ratio,
    sum_or_zero,
)
from tillstream.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    period_index,
    period_start,
    utc_date,
)
from tillstream.operators.joins import join_dimension
from tillstream.operators.percentiles import exact_percentiles
from tillstream.session import get_shuffle_partitions

_MINUTES_PER_DAY = DAY // MINUTE

# Maps each cube dimension to its bit in the `rolled_up` grouping ID, set when the dimension is rolled up.
_CUBE_DIMENSIONS = {"event_date": 4, "category": 2, "status": 1}

# A minute is a spike if it has at least SPIKE_MIN_ORDERS orders and more than SPIKE_FACTOR times
# the mean of the BASELINE_MINUTES before it.
SPIKE_MIN_ORDERS = 5
SPIKE_FACTOR = 5
BASELINE_MINUTES = 60


def cube(bronze: DataFrame) -> DataFrame:
    """Compute the dashboard's measures for every grouping set of event date, category and status.

    `rolled_up` is a grouping ID bitmask that distinguishes a rolled-up dimension from a null value:
    4 for the date, 2 for the category and 1 for the status.

    `DataFrame.cube` would expand every buyer's rows eightfold to count distinct buyers. Instead, each
    buyer is counted in only one of the cells that a grouping set merges. This makes the counts additive
    like the other measures, so only the cell totals are expanded.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    per_buyer = (
        bronze.withColumn("event_date", utc_date("event_time"))
        .groupBy(*dimensions, "user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum(finite_or_null("amount")).alias("revenue"),
            F.count(finite_or_null("amount")).alias("priced_orders"),
        )
    )
    flags = {
        f"credited_{grouping_id}": is_first
        for grouping_id, is_first in enumerate(_first_buyer_cell_flags())
    }
    cells = (
        # Use a fixed partition count: AQE would size partitions by compressed bytes, not by sort memory.
        per_buyer.repartition(get_shuffle_partitions(bronze.sparkSession), "user_id")
        .withColumns(flags)
        .groupBy(*dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("orders", "revenue", "priced_orders")
            ),
            F.array(
                *(F.count(F.when(F.col(name), F.col("user_id"))) for name in flags)
            ).alias("credited"),
        )
    )
    is_rolled_up = {
        name: F.col("rolled_up").bitwiseAND(bit) != 0
        for name, bit in _CUBE_DIMENSIONS.items()
    }
    return (
        cells.select("*", F.posexplode("credited").alias("rolled_up", "buyers"))
        .withColumns(
            {name: F.when(~is_rolled_up[name], F.col(name)) for name in dimensions}
        )
        .groupBy("rolled_up", *dimensions)
        .agg(
            F.sum("orders").alias("orders"),
            sum_or_zero("buyers").alias("buyers"),
            sum_or_zero("revenue").alias("total_revenue"),
            F.try_divide(F.sum("revenue"), F.sum("priced_orders")).alias(
                "avg_order_value"
            ),
        )
    )


def moving_average(bronze: DataFrame, minutes: int = 15) -> DataFrame:
    """Return revenue, its trailing average and the day-to-date total for every minute of each date with orders."""
    totals = _minute_totals(bronze)
    day_start = F.col("day") * _MINUTES_PER_DAY
    minutes_with_lookback = F.sequence(
        day_start - (minutes - 1), day_start + _MINUTES_PER_DAY - 1
    )
    time_spine = (
        totals.select(floor_div(F.col("minute"), _MINUTES_PER_DAY).alias("day"))
        .distinct()
        .withColumn("minute", F.explode(minutes_with_lookback))
    )
    day_window = Window.partitionBy("day").orderBy("minute")
    in_day = F.col("minute") >= day_start
    return (
        time_spine.join(totals, "minute", "left")
        .withColumns(
            {"orders": F.zeroifnull("orders"), "revenue": F.zeroifnull("revenue")}
        )
        .withColumns(
            {
                "window_start": period_start(F.col("minute"), MINUTE),
                "moving_avg": F.sum("revenue").over(
                    day_window.rowsBetween(1 - minutes, 0)
                )
                / minutes,
                "day_to_date": F.sum(F.when(in_day, F.col("revenue"))).over(day_window),
            }
        )
        .filter(in_day)
        .select("window_start", "orders", "revenue", "moving_avg", "day_to_date")
    )


def detect_order_spikes(bronze: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive minutes whose order counts far exceed the preceding hour's rate.

    Each day partition finds the runs that start in it, with a one-hour lookback and a one-day lookahead.
    This suffices because a run must grow exponentially to stay above its baseline, which can't last a day.
    """
    minute = F.col("minute")
    first_day = floor_div(minute, _MINUTES_PER_DAY) - 1
    last_day = floor_div(minute + BASELINE_MINUTES + 1, _MINUTES_PER_DAY)
    day_window = Window.partitionBy("day").orderBy("minute")
    baseline_orders = F.zeroifnull(
        F.sum("orders").over(day_window.rangeBetween(-BASELINE_MINUTES, -1))
    )
    exceeds_baseline = (
        F.col("orders") * BASELINE_MINUTES > F.col("before") * SPIKE_FACTOR
    )
    runs = (
        _minute_totals(bronze)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("before", baseline_orders)
        .filter((F.col("orders") >= SPIKE_MIN_ORDERS) & exceeds_baseline)
        .withColumn("run", minute - F.row_number().over(day_window))
        .groupBy("day", "run")
        .agg(
            period_start(F.min(minute), MINUTE).alias("spike_start"),
            period_start(F.max(minute) + 1, MINUTE).alias("spike_end"),
            F.sum("orders").alias("orders"),
            F.max("orders").alias("peak_orders"),
            F.sum("revenue").alias("revenue"),
            (F.min_by("before", minute) / BASELINE_MINUTES).alias("baseline"),
        )
    )
    return runs.filter(period_index("spike_start", DAY) == F.col("day")).drop(
        "day", "run"
    )


def daily_growth(bronze: DataFrame) -> DataFrame:
    """Return daily revenue per category, with its share of the day and day-over-day and week-over-week ratios."""
    daily_totals = (
        bronze.filter(F.col("event_time").isNotNull() & F.col("category").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"), "category")
        .agg(F.count("*").alias("orders"), finite_sum("amount").alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date("event_date"))
    base_windows = {
        "day_share": Window.partitionBy("event_date"),
        "day_ratio": category_window.rangeBetween(-1, -1),
        "week_ratio": category_window.rangeBetween(-7, -7),
    }
    return daily_totals.withColumns(
        {
            name: revenue_ratio(F.col("revenue"), F.sum("revenue").over(window))
            for name, window in base_windows.items()
        }
    )


def detect_outliers(bronze: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return orders more than `iqr_multiplier` interquartile ranges outside their category's exact quartiles."""
    orders = bronze.filter(F.col("category").isNotNull() & is_finite("amount"))
    quartiles = exact_percentiles(orders, "category", "amount", [25, 75]).toDF(
        "category", "q1", "q3"
    )
    amount = F.col("amount")
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    too_low = F.col("q1") - margin - amount > HALF_CENT
    too_high = amount - (F.col("q3") + margin) > HALF_CENT
    side = F.when(too_low, "low").otherwise("high").alias("side")
    outliers = join_dimension(orders, quartiles, "category").filter(too_low | too_high)
    return outliers.select(
        "order_id", "category", "amount", "event_time", "q1", "q3", side
    )


def _minute_totals(bronze: DataFrame) -> DataFrame:
    return (
        bronze.filter(F.col("event_time").isNotNull())
        .groupBy(period_index("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("orders"), finite_sum("amount").alias("revenue"))
    )


def _first_buyer_cell_flags() -> list[Column]:
    """Return one flag per grouping ID that marks each buyer's first cell among the cells merged together.

    Requires one row per buyer and cell. Every subset of three dimensions is a prefix of one of their
    rotations, so three sorts cover all eight grouping sets.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    flags = {0: F.lit(True)}
    for shift in range(len(dimensions)):
        rotation = dimensions[shift:] + dimensions[:shift]
        buyer_window = Window.partitionBy("user_id").orderBy(*rotation)
        grouping_id, is_first = (
            sum(_CUBE_DIMENSIONS.values()),
            F.row_number().over(buyer_window) == 1,
        )
        for name in rotation:
            flags.setdefault(grouping_id, is_first)
            grouping_id -= _CUBE_DIMENSIONS[name]
            is_first = is_first | ~F.lag(name).over(buyer_window).eqNullSafe(
                F.col(name)
            )
    return [flags[grouping_id] for grouping_id in range(2 ** len(dimensions))]
