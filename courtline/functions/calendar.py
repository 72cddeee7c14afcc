"""Calendar features of a game date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_utc(c: Column | str) -> Column:
    """ISO timestamp text such as '2019-11-02T00:00:00.000Z' read as a UTC timestamp; NULL if malformed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c)


def whole_days_until(ts: Column, end: dt.datetime) -> Column:
    """Whole days from `ts` to `end`, floored, so a 23-hour gap is 0 and times after `end` give negatives."""
    end_micros = int((end.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                     / dt.timedelta(microseconds=1))
    return F.floor((F.lit(end_micros) - F.unix_micros(ts)) / F.lit(MICROS_PER_DAY)).cast("bigint")


def is_playoff_month(ts: Column, first_month: int = 4) -> Column:
    return F.when(F.month(ts) >= first_month, 1).otherwise(0)


def late_season_weight(days_remaining: Column, horizon_days: float = 365.0, clamp: bool = False) -> Column:
    """max(0, 1 - days/horizon); NULL days stay NULL rather than becoming 0.

    Without `clamp` the weight exceeds 1 for games after the season end; with it, it stops at 1.
    """
    weight = F.greatest(F.lit(0.0), 1.0 - days_remaining / F.lit(horizon_days))
    if clamp:
        weight = F.least(F.lit(1.0), weight)
    return F.when(days_remaining.isNotNull(), weight)
