"""Scalar column functions: global ids, money, instants, local time and weeks.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant that names its offset: a 'Z' or +hh:mm / +hhmm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
DIGITS_PATTERN = r"^[0-9]+$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gid_to_id(c) -> Column:
    """Numeric id from a global id such as ``gid://shop/Order/5000000000001``.

    The digits after the last '/', as bigint; NULL when that segment is not all
    digits or does not fit.
    """
    tail = F.substring_index(_col(c), "/", -1)
    return F.when(tail.rlike(DIGITS_PATTERN), tail.try_cast("bigint"))


def parse_money(c) -> Column:
    """Money text as an exact DECIMAL(20,4); NULL when it does not parse."""
    return F.trim(_col(c)).try_cast("decimal(20,4)")


def parse_instant(c) -> Column:
    """ISO-8601 text with a 'Z' or an explicit offset, as a UTC instant.

    Text without an offset (a local wall time with no zone), empty text and words
    such as 'soon' give NULL rather than a guessed instant.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_whole_number(c) -> Column:
    """Whole-number text as int; NULL for fractions, words and overflow."""
    text = F.trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def _instant_literal(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def instant(value) -> Column:
    """A UTC instant literal from a datetime, a date (midnight UTC) or ISO text."""
    return _instant_literal(value)


def local_wall_time(c, zone: str) -> Column:
    """The wall-clock time in ``zone`` at a UTC instant, as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c).cast("timestamp_ntz"))


def local_date(c, zone: str) -> Column:
    """The calendar date in ``zone`` at a UTC instant."""
    return F.to_date(local_wall_time(c, zone))


def utc_offset_minutes(c, zone: str) -> Column:
    """Offset of ``zone`` from UTC at a UTC instant, in minutes (-360 for CST)."""
    wall = local_wall_time(c, zone).cast("timestamp")
    return ((F.unix_seconds(wall) - F.unix_seconds(_col(c))) / 60).cast("int")


def week_start(date_col) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(date_col)).cast("date")


def zone_day_start(day, zone: str) -> Column:
    """The UTC instant at which calendar ``day`` (a column, a date or an ISO date) starts in ``zone``.

    Where the clocks skip or repeat midnight, it is the day's first moment.
    """
    d = day if isinstance(day, Column) else F.lit(day.isoformat() if isinstance(day, dt.date) else str(day)).cast("date")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), d.cast("timestamp_ntz")).cast("timestamp")


def normal_text(c) -> Column:
    """Text in lower case without white space around it, for comparing what people typed."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def differs(left: Column, right: Column) -> Column:
    """True when two values differ, NULL counting as a value of its own."""
    return ~left.eqNullSafe(right)


def local_to_utc(c, zone: str) -> Column:
    """A zone-less local wall time in ``zone`` as a UTC instant.

    An ambiguous wall time (the repeated hour when clocks fall back) is read as
    standard time, the later of the two instants: when the instant an hour later
    shows the same wall time, that later instant is taken.  A skipped wall time
    (spring forward) moves forward by the gap.
    """
    wall = _col(c).cast("timestamp_ntz")
    first = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    later = first + F.expr("INTERVAL 1 HOUR")
    same_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), later) == wall
    return F.when(same_wall, later).otherwise(first).cast("timestamp")


def utc_to_local_text(c, zone: str) -> Column:
    """A UTC instant as local wall-time text in ``zone`` ('yyyy-MM-dd HH:mm:ss', no zone)."""
    return F.date_format(local_wall_time(c, zone), "yyyy-MM-dd HH:mm:ss")


def local_to_utc_text(c, zone: str) -> Column:
    """Local wall-time text in ``zone`` as UTC ISO text ending in 'Z'."""
    return F.date_format(local_to_utc(c, zone), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def local_midnight_utc_date(c, zone: str) -> Column:
    """The UTC date on which a local date starts in ``zone``."""
    return F.to_date(zone_day_start(F.to_date(_col(c)), zone))


def business_date(now, zone: str) -> Column:
    """The calendar date in ``zone`` at instant ``now`` (passed in, never read from a clock)."""
    return local_date(instant(now), zone)


def parse_date(c) -> Column:
    """'yyyy-MM-dd' text as a date (the open end 9999-12-31 included); NULL otherwise."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


# Day offsets of a request's milestones: deposit created, remaining created,
# deposit paid, remaining paid, pickup.
TIMELINE_DAYS = [0, 1, 3, 5, 6]


def request_timeline(start, zone: str) -> Column:
    """Five milestones from ``start``, as local ISO text with the zone's offset."""
    return F.array(*[local_iso(_col(start) + F.make_dt_interval(F.lit(d)), zone) for d in TIMELINE_DAYS])


def local_iso(instant: Column, zone: str, offset_separator: str = ":") -> Column:
    """A UTC instant as ISO wall time in ``zone`` with the offset in force then, fractions dropped."""
    local = F.from_utc_timestamp(instant, zone)
    minutes = ((F.unix_timestamp(local) - F.unix_timestamp(instant)) / 60).cast("int")
    size = F.abs(minutes)
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.when(minutes < 0, "-").otherwise("+"),
                    F.lpad(F.floor(size / 60).cast("string"), 2, "0"), F.lit(offset_separator),
                    F.lpad((size % 60).cast("string"), 2, "0"))


def contact_fields(full_name, domain: str = "example.com", area: str = "+1555", number: Column | None = None) -> Column:
    """First and last name from a full name, with an email and a phone built from them.

    The phone is ``area`` and ``number``, by default seven digits that follow from the name.
    """
    name = F.trim(_col(full_name))
    first = F.split_part(name, F.lit(" "), F.lit(1))
    last = F.split_part(name, F.lit(" "), F.lit(2))
    if number is None:
        number = F.lpad(F.pmod(F.xxhash64(name), F.lit(10_000_000)).cast("string"), 7, "0")
    return F.struct(first.alias("first_name"), last.alias("last_name"),
                    F.concat(first, F.lit("."), last, F.lit(f"@{domain}")).alias("email"),
                    F.concat(F.lit(area), number).alias("phone"))
