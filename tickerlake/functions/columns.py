"""Date, key and identifier expressions.

Day arithmetic is done on epoch numbers so results do not depend on the
session time zone: a day is always a UTC day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_of_epoch(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def utc_date_of_epoch_millis(c: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(c) / (SECONDS_PER_DAY * 1000)).cast("int"))


def epoch_of_date(c: Column | str) -> Column:
    """Epoch seconds of 00:00 UTC on a date."""
    return F.unix_date(_col(c)).cast("bigint") * SECONDS_PER_DAY


def epoch_of_py_date(d: dt.date | str) -> int:
    """Epoch seconds of 00:00 UTC on a Python date (for pushed-down range filters)."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return (d - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def after_first_underscore(c: Column | str) -> Column:
    """Text after the first '_' (``t3_abc`` gives ``abc``); NULL when there is none."""
    c = _col(c)
    pos = F.instr(c, "_")
    return F.when(pos > 0, c.substr(pos + 1, F.lit(2147483647)))


def thread_of(submission_id: Column | str = "submission_id", link_id: Column | str = "link_id") -> Column:
    """The thread of a comment: its submission id, else the link id after its prefix."""
    return F.coalesce(_col(submission_id), after_first_underscore(link_id))


def in_utc_days(epoch: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """Epoch seconds falling on UTC dates ``start``..``end`` inclusive.

    Written as two comparisons on the raw column so Parquet row groups are
    skipped by the pushed-down filter.
    """
    c = _col(epoch)
    return (c >= F.lit(epoch_of_py_date(start))) & (c < F.lit(epoch_of_py_date(end) + SECONDS_PER_DAY))
