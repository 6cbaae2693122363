"""Cohort retention analysis.

Retention at an offset is the share of a cohort that is active in that exact period. Periods with
no active users are omitted rather than reported with a retention of 0.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.dates import (
    DateRange,
    month_start,
    calendar_months_between,
    week_start,
)
from metricloom.functions.numbers import MONEY_TYPE, round_half_even, total
from metricloom.operators.engagement import with_previous_week
from metricloom.operators.events import filter_up_to
from metricloom.operators.significance import rename_group_columns, mann_whitney_test
from metricloom.session import checkpoint

LOOKBACK_DAYS = 20
BITS_PER_WORD = 64

# Mathematically equal medians can differ by floating-point error. Round so they rank as ties.
CURVE_DECIMAL_PLACES = 12


def first_days(events: DataFrame) -> DataFrame:
    """Return each user's first active day per source as their ``cohort``."""
    return events.groupBy("source", "user_id").agg(F.min("day").alias("cohort"))


def cohort_sizes(events: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count new users per source and day over the full history."""
    members = first_days(events.filter(F.col("source").isin(*sources)))
    return members.groupBy("source", "cohort").agg(F.count("*").alias("cohort_size"))


def _day_bitmaps(day_number: Column, num_days: int) -> dict[str, Column]:
    """Build bitmap aggregates that set bit k for day k, in enough words to cover ``num_days``."""
    bitmaps = {}
    for word_index, first_day in enumerate(range(0, num_days, BITS_PER_WORD)):
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), day_number - first_day
        )
        in_word = day_number.between(first_day, first_day + BITS_PER_WORD - 1)
        bitmaps[f"active_{word_index}"] = F.bit_or(
            F.when(in_word, bit_mask).otherwise(0)
        )
    return bitmaps


def daily_cohort_activity(
    events: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count active ``users`` per source, daily cohort and day, for cohorts in the lookback window.

    Cohorts are assigned over the full history, and a user belongs to one cohort per source. An
    event from any source counts as activity. Recent active days are encoded as a bitmap, so the
    event log is scanned once and reduced to one row per user and source before the shuffle.
    """
    lookback = DateRange(as_of.date() - timedelta(days=lookback_days), as_of.date())
    bitmaps = _day_bitmaps(F.datediff("day", F.lit(lookback.first)), lookback_days + 1)
    user_window = Window.partitionBy("user_id")
    members = (
        filter_up_to(events, as_of)
        .groupBy("user_id", "source")
        .agg(
            F.min("day").alias("cohort"),
            *[bits.alias(name) for name, bits in bitmaps.items()],
        )
        .withColumns({name: F.bit_or(name).over(user_window) for name in bitmaps})
        .filter(F.col("source").isNotNull() & lookback.contains("cohort"))
    )
    users_by_day = [
        F.sum(F.bit_get(f"active_{k // BITS_PER_WORD}", F.lit(k % BITS_PER_WORD)))
        for k in range(lookback_days + 1)
    ]
    return (
        members.groupBy("source", "cohort")
        .agg(F.array(*users_by_day).alias("users_by_day"))
        .select(
            "source",
            "cohort",
            F.posexplode("users_by_day").alias("day_number", "users"),
        )
        .withColumn("day", F.date_add(F.lit(lookback.first), "day_number"))
        .filter((F.col("day") >= F.col("cohort")) & (F.col("users") > 0))
        .select("source", "cohort", "day", "users")
    )


def with_retention(
    counts: DataFrame, cohort_cols: Sequence[str], offset_col: str, count_col: str
) -> DataFrame:
    """Add ``cohort_size`` (``count_col`` at offset 0) and ``retention`` (count / cohort size)."""
    cohort_size = F.max(F.when(F.col(offset_col) == 0, F.col(count_col))).over(
        Window.partitionBy(*cohort_cols)
    )
    return counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col(count_col) / F.col("cohort_size")
    )


def daily_retention(
    events: DataFrame,
    as_of: datetime,
    sources: Sequence[str],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute retention per source, recent daily cohort and ``day_offset``."""
    counts = (
        daily_cohort_activity(events, as_of, lookback_days)
        .filter(F.col("source").isin(*sources))
        .select(
            "source", "cohort", F.datediff("day", "cohort").alias("day_offset"), "users"
        )
    )
    return with_retention(counts, ["source", "cohort"], "day_offset", "users")


def daily_retention_matrix(
    retention: DataFrame, max_offset: int = LOOKBACK_DAYS
) -> DataFrame:
    """Pivot daily retention to one row per cohort, with columns ``d0``, ``d1`` and so on."""
    offset_columns = [
        F.max(F.when(F.col("day_offset") == k, F.col("retention"))).alias(f"d{k}")
        for k in range(max_offset + 1)
    ]
    return retention.groupBy("source", "cohort", "cohort_size").agg(*offset_columns)


def median_curves(retention: DataFrame) -> DataFrame:
    """Compute median retention per source and offset after day 0, over cohorts with that offset.

    Each median aggregates at most one value per lookback day, regardless of user count.
    """
    return (
        retention.filter(F.col("day_offset") > 0)
        .groupBy("source", "day_offset")
        .agg(
            F.count("*").alias("cohorts"),
            F.median("retention").alias("median_retention"),
        )
    )


def compare_curves(curves: DataFrame, source_a: str, source_b: str) -> DataFrame:
    """Run a Mann-Whitney U test on the points of two sources' median retention curves."""
    points = curves.withColumn(
        "point", round_half_even(F.col("median_retention"), CURVE_DECIMAL_PLACES)
    )
    result = mann_whitney_test(points, "point", source_a, source_b, group="source")
    return rename_group_columns(
        result.select("n_a", "n_b", "u", "p_value"), source_a, source_b
    )


def retention_after_experiment(
    events: DataFrame, dates: DateRange, groups: Sequence[int]
) -> DataFrame:
    """Compute the share of each group's users who are active on each day after the experiment."""
    members = (
        events.filter(dates.contains("day") & F.col("exp_group").isin(*groups))
        .select("exp_group", "user_id")
        .distinct()
    )
    post_period_activity = (
        events.filter(F.col("day") > dates.last)
        .select("user_id", F.datediff("day", F.lit(dates.last)).alias("day_offset"))
        .distinct()
    )
    group_sizes = members.groupBy("exp_group").agg(F.count("*").alias("group_size"))
    return (
        members.join(post_period_activity, "user_id")
        .groupBy("exp_group", "day_offset")
        .agg(F.count("*").alias("users"))
        .join(F.broadcast(group_sizes), "exp_group")
        .withColumn("retention", F.col("users") / F.col("group_size"))
    )


def weekly_audience_flow(events: DataFrame, as_of: datetime) -> DataFrame:
    """Split each week's users into ``new``, ``retained`` and ``returned``, and count ``lapsed``.

    Retained users were also active the previous week, and returned users only before that. Lapsed
    users were active the previous week but not this one; their count is provisional for the week
    of ``as_of``.
    """
    week = F.col("week")
    user_window = Window.partitionBy("user_id").orderBy(week)
    gap_days = F.datediff(week, F.lag(week).over(user_window))
    counts = (
        filter_up_to(events, as_of)
        .select("user_id", week_start("day").alias("week"))
        .distinct()
        .withColumn("days_away", gap_days)
        .groupBy(week)
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("days_away").isNull()).alias("new"),
            F.count_if(F.col("days_away") == 7).alias("retained"),
            F.count_if(F.col("days_away") > 7).alias("returned"),
        )
    )
    return (
        with_previous_week(counts, "users")
        .filter(week <= as_of.date())
        .withColumn("lapsed", F.col("previous") - F.col("retained"))
        .select(
            week.alias("week_start"), "users", "new", "retained", "returned", "lapsed"
        )
    )


def _aggregate_buyer_months(purchases: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate purchases per buyer and month, adding ``cohort`` and ``month_offset``."""
    first_month = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return (
        purchases.filter(F.col("purchased_at").isNotNull())
        .groupBy("customer_unique_id", month_start("purchased_at").alias("month"))
        .agg(F.count("*").alias("purchases"), *aggregates)
        .withColumn("cohort", first_month)
        .withColumn("month_offset", calendar_months_between("month", "cohort"))
    )


def monthly_retention(purchases: DataFrame) -> DataFrame:
    """Compute buyer retention per month of first purchase and ``month_offset``."""
    counts = (
        _aggregate_buyer_months(purchases)
        .groupBy("cohort", "month_offset")
        .agg(F.count("*").alias("buyers"))
    )
    return with_retention(counts, ["cohort"], "month_offset", "buyers")


def monthly_retention_matrix(retention: DataFrame) -> DataFrame:
    """Collect monthly retention into one array per cohort, null-padded to the longest history."""
    checkpointed = checkpoint(retention)
    max_offset = checkpointed.agg(F.max("month_offset")).scalar()
    retention_by_offset = F.map_from_entries(
        F.collect_list(F.struct("month_offset", "retention"))
    )
    retention_array = F.transform(
        F.sequence(F.lit(0), "last_offset"), lambda k: F.col("by_offset")[k]
    )
    return (
        checkpointed.groupBy("cohort", "cohort_size")
        .agg(retention_by_offset.alias("by_offset"))
        .withColumn("last_offset", max_offset)
        .select("cohort", "cohort_size", retention_array.alias("retention"))
    )


def find_best_cohorts(
    retention: DataFrame, scopes: Mapping[str, DateRange | None], month_offset: int = 3
) -> DataFrame:
    """Return each scope's highest-retention cohort at an offset, breaking ties by earliest cohort.

    Each named scope includes the cohorts in its date range, or all cohorts if the range is None.
    """
    scope_labels = [
        F.lit(name) if dates is None else F.when(dates.contains("cohort"), name)
        for name, dates in scopes.items()
    ]
    candidate = F.struct(
        "cohort", "cohort_size", F.col("buyers").alias("returned"), "retention"
    )
    return (
        retention.filter(F.col("month_offset") == month_offset)
        .withColumn("scope", F.explode(F.array_compact(F.array(*scope_labels))))
        .groupBy("scope")
        .agg(F.min_by(candidate, F.struct(-F.col("retention"), "cohort")).alias("best"))
        .select("scope", "best.*")
    )


def cohort_revenue(purchases_with_totals: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue, cumulative revenue and cumulative revenue per buyer."""
    monthly_totals = (
        _aggregate_buyer_months(
            purchases_with_totals, total("order_total").alias("revenue")
        )
        .groupBy("cohort", "month_offset")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month_offset")
    cohort_size = F.first("buyers").over(cumulative_window)
    running_revenue = F.sum("revenue").over(cumulative_window).cast(MONEY_TYPE)
    return monthly_totals.select(
        "cohort",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "purchases",
        "revenue",
        running_revenue.alias("running_revenue"),
        (running_revenue.cast("double") / cohort_size).alias("revenue_per_buyer"),
    )
