"""Date and time expressions in the shop's local time, independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    hour,
    lit,
    make_dt_interval,
    month,
    quarter,
    to_date,
    trunc,
    weekday,
    year,
)

from tillroll.functions.numeric import any_of

SATURDAY = 5
MAX_SCAN_RANGES = 32


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Extract calendar fields from a timestamp. Days run from Monday (0) to Sunday (6)."""
    return {
        "year": year(ts),
        "month": month(ts),
        "day_of_week": weekday(ts),
        "hour": hour(ts),
        "is_weekend": (weekday(ts) >= SATURDAY).cast("int"),
        "quarter": quarter(ts),
    }


def timestamp_ntz_lit(ts: datetime | None) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(ts and ts.isoformat()).cast("timestamp_ntz")


def build_pruning_filter(ts: Column, periods: Iterable[tuple[date, date]]) -> Column:
    """Build a file-pruning predicate that covers the given inclusive date ranges.

    Above ``MAX_SCAN_RANGES`` periods, neighbours are merged, so apply an exact filter afterwards.
    """
    sorted_periods = sorted(periods)
    chunk_size = max(1, math.ceil(len(sorted_periods) / MAX_SCAN_RANGES))
    predicates = [lit(False)]
    for offset in range(0, len(sorted_periods), chunk_size):
        chunk = sorted_periods[offset : offset + chunk_size]
        start = datetime.combine(chunk[0][0], datetime.min.time())
        end = datetime.combine(chunk[-1][1], datetime.max.time())
        predicates.append(
            (ts >= timestamp_ntz_lit(start)) & (ts <= timestamp_ntz_lit(end))
        )
    return any_of(predicates)


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, not calendar days, from ``start`` to ``end``."""
    return extract(lit("DAY"), end - start).cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(ts), "month")
