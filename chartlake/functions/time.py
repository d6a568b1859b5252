"""Zone-free time expressions over ``timestamp_ntz`` stamps.

``date_format`` routes even zone-less values through the session time zone
(in a zone with daylight saving, 02:30 on the spring-forward day comes out
as 03:30).  The helpers here use field extractors, which never shift a
zone-less value, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_text(ts) -> Column:
    """The stamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, always six fractional digits."""
    ts = _col(ts)
    micros = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return F.when(ts.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%06d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        (micros / 1_000_000).cast("int"), micros % 1_000_000))


def stamp_literal(value: dt.datetime) -> Column:
    """A zone-less stamp literal.

    A Python ``datetime`` literal would pass through the Python process's
    zone and then the session's; its ISO text cast to ``timestamp_ntz`` does
    not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(ts, day: dt.date) -> Column:
    """``ts`` falls on calendar ``day``: a half-open range Parquet can push down."""
    return stamped_within(ts, [day])


def stamped_within(ts, days) -> Column:
    """``ts`` falls between the first and the last of ``days``; false if there are none."""
    days = list(days)
    if not days:
        return F.lit(False)
    start, last = (dt.datetime.combine(day, dt.time()) for day in (min(days), max(days)))
    return ((_col(ts) >= stamp_literal(start))
            & (_col(ts) < stamp_literal(last + dt.timedelta(days=1))))


def text_to_stamp(text) -> Column:
    """Parse stamp text back to a microsecond ``timestamp_ntz``; null if unparsable."""
    return _col(text).try_cast("timestamp_ntz")


def day_label(ts) -> Column:
    """Year, two-digit month and unpadded day: ``2025-01-3``.

    The label sorts as text, so day 10 sorts before day 3.
    """
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("-"),
                    F.lpad(F.month(ts).cast("string"), 2, "0"), F.lit("-"),
                    F.dayofmonth(ts).cast("string"))


def snapshot_date(ts) -> Column:
    """The stamp's calendar date; the history table's partition value."""
    return _col(ts).cast("date")


def week_start(d) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
