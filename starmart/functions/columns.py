"""Column expressions shared by the load and the reports.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import KNOWN_STATUSES

# Share of an order's price kept by the craftsman and by the platform.
CRAFTSMAN_RATE = Decimal("0.9")
PLATFORM_RATE = Decimal("0.1")

# The mark used when the load log is empty, so that the first refresh is a full build.
EPOCH_MARK = "1900-01-01 00:00:00"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digest(*cols, digests=()) -> Column:
    """16 bytes that stand for the values of `cols` in joins and groups; null if one of them is null.

    They are half a SHA-256: no two values that anybody has found or can make share it.
    `digests` are columns made by this function, which count as further values.
    """
    texts = [col(c).cast("string") for c in cols]
    marked = [part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), t)]
    # Digests are all of one length, so nothing needs to mark where they end.
    whole = F.concat(*digests, F.concat(*marked).cast("binary")) if digests else F.concat(*marked)
    return F.unhex(F.substring(F.sha2(whole, 256), 1, 32))


def month_label(created) -> Column:
    """'YYYY-MM' of a date: the report period of an order."""
    return F.date_format(col(created), "yyyy-MM")


def days_to_complete(completed, created) -> Column:
    """Whole days from creation to completion; negative allowed, null without a completion."""
    return F.datediff(col(completed), col(created))


def stamp(value) -> Column:
    """A load stamp literal; without a UTC offset it is read in the session time zone."""
    return F.to_timestamp(F.lit(_as_datetime(value).isoformat(" ")))


def _as_datetime(value) -> datetime:
    if not isinstance(value, date):
        return datetime.fromisoformat(str(value))
    return value if isinstance(value, datetime) else datetime(value.year, value.month, value.day)


def stamp_text(value) -> str:
    """A load stamp in UTC with microseconds, so that texts sort as the stamps do, whatever offsets they were given with."""
    value = _as_datetime(value)
    if value.tzinfo is None:
        session = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        return utc_text(session.sql("SELECT unix_micros(to_timestamp(:value))", {"value": value.isoformat(" ")}).first()[0])
    return value.astimezone(timezone.utc).isoformat(" ", "microseconds")


def utc_text(micros: int) -> str:
    """Microseconds since 1970 as `stamp_text` writes them."""
    return (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)).isoformat(" ", "microseconds")


def customer_expenses(price_sum, dtype: str = "decimal(15,2)") -> Column:
    """90% of the summed price, half up to cents."""
    return (col(price_sum) * F.lit(CRAFTSMAN_RATE)).cast(dtype)


def platform_money(price_sum) -> Column:
    """10% of the summed price, rounded half away from zero to a whole unit."""
    return F.round(col(price_sum) * F.lit(PLATFORM_RATE), 0).cast("bigint")


def mean_half_up(price_sum, n, scale: int = 2, precision: int = 10) -> Column:
    """Exact mean of a decimal sum over a count, rounded half away from zero.

    Dividing first and casting after rounds twice (once at Spark's division scale),
    which is wrong for large groups; integral division of scaled units is exact.
    """
    units = (F.abs(col(price_sum)) * F.lit(10 ** scale)).cast("decimal(38,0)")
    count = col(n).cast("decimal(20,0)")
    q = F.call_function("div", units * 2 + count, count * 2)
    signed = F.when(col(price_sum) < 0, -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def median_days(days) -> Column:
    """Exact continuous median (mean of the two middle values), null when none."""
    return F.percentile(col(days), F.lit(0.5))


def status_is(status_col, value: str) -> Column:
    return col(status_col) == F.lit(value)


def status_counts(status_col="order_status") -> list[Column]:
    """Counts of the four known statuses (exact match) and of non-null not-done statuses."""
    s = col(status_col)
    names = ("count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done")
    out = [F.count_if(s == F.lit(v)).alias(n) for v, n in zip(KNOWN_STATUSES, names)]
    out.append(F.count_if(s.isNotNull() & (s != F.lit("done"))).alias("count_order_not_done"))
    return out


def fold(c) -> Column:
    """Outer white space removed and letters lower-cased, for loose key comparison."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def same(a, b) -> Column:
    """Null-safe equality."""
    return col(a).eqNullSafe(col(b))
