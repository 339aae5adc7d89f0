"""Compute the operating days of GTFS services from weekday flags, date ranges and exceptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raillake.functions.clock import parse_compact_date
from raillake.operators.joins import union_all
from raillake.plans.feeds.gtfs import DAYS_PER_WEEK, with_weekly_frequency
from raillake.sources.tables import WEEKDAYS

# Days are counted from the Unix epoch (1970-01-01), which was a Thursday.
_EPOCH_WEEKDAY = WEEKDAYS.index("thursday")


def calendar_frequency(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Return scheduled, added, removed and operating day counts and weekly frequency per service in either table.

    Overlapping periods of a service are merged so each day counts once, and removals take precedence over additions.
    Periods are never exploded into daily rows. For each weekday, a sweep line sorts only the period boundaries and
    exception dates and measures the intervals between them, so the cost is independent of period length.
    """
    events = union_all(
        [_period_bounds(calendar), _parse_exceptions(calendar_dates)]
    ).groupBy("service_id", "day")
    events = events.agg(
        F.sum("opened").alias("opened"), F.max("exception").alias("exception")
    )
    window = Window.partitionBy(
        "service_id", F.pmod("day", F.lit(DAYS_PER_WEEK))
    ).orderBy("day")
    intervals = events.withColumns(
        {
            "covered": F.sum("opened").over(window) > 0,
            "next": F.lead("day").over(window),
        }
    )
    interval_counts = intervals.selectExpr(
        "service_id",
        f"if(covered, (next - day) div {DAYS_PER_WEEK}, 0) as scheduled",
        "int(exception <=> 1 and scheduled = 0) as added",
        "int(exception <=> 2 and scheduled > 0) as removed",
        "scheduled + added - removed as running",
        f"if(running > 0, day + removed * {DAYS_PER_WEEK}, null) as first_day",
        f"int(first_day + (running - 1) * {DAYS_PER_WEEK}) as last_day",
    )
    service_counts = interval_counts.groupBy("service_id").agg(
        *(
            F.sum(name).alias(f"{name}_days")
            for name in ("scheduled", "added", "removed")
        ),
        F.sum("running").alias("run_count"),
        F.date_from_unix_date(F.min("first_day")).alias("first_date"),
        F.date_from_unix_date(F.max("last_day")).alias("last_date"),
    )
    return with_weekly_frequency(service_counts)


def _parse_epoch_day(date_col: str) -> Column:
    return F.unix_date(parse_compact_date(F.col(date_col)))


def _period_bounds(calendar: DataFrame) -> DataFrame:
    """Return each active weekday's first occurrence from the start of each period and its first after the end.

    Periods with an invalid date range or no active weekday produce rows with a null ``day``.
    """
    periods = calendar.withColumns(
        {
            "start": _parse_epoch_day("start_date"),
            "stop": _parse_epoch_day("end_date") + 1,
        }
    )
    active_weekdays = ", ".join(
        f"if({name} = 1 and start < stop, {i}, null)" for i, name in enumerate(WEEKDAYS)
    )
    align_to_weekday = (
        f"{{0}} + pmod(weekday - {_EPOCH_WEEKDAY} - {{0}}, {DAYS_PER_WEEK})".format
    )
    by_weekday = periods.selectExpr(
        "*", f"explode_outer(array_compact(array({active_weekdays}))) as weekday"
    )
    bounds_expr = f"stack(2, {align_to_weekday('start')}, 1, {align_to_weekday('stop')}, -1) as (day, opened)"
    return by_weekday.selectExpr("service_id", bounds_expr)


def _parse_exceptions(calendar_dates: DataFrame) -> DataFrame:
    epoch_day = F.when(
        F.col("exception_type").isin(1, 2), _parse_epoch_day("service_date")
    )
    exceptions = calendar_dates.withColumn("day", epoch_day)
    return exceptions.selectExpr(
        "service_id", "day", "nvl2(day, exception_type, null) as exception"
    )
