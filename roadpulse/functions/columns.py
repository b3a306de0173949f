"""Native column expressions (no Python UDFs): parsing, calendar parts, hashing, geometry.

Calendar parts are computed from epoch arithmetic, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
EARTH_RADIUS_KM = 6371.0

_TS_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c) -> Column:
    """Lenient timestamp parse of export text; anything malformed becomes NULL.

    Accepted: ``YYYY-MM-DD`` then space or ``T``, ``HH:MM:SS``, an optional
    fraction, and an optional ``Z`` or ``±HH:MM`` offset (none means UTC).
    Impossible calendar values (Feb 30, hour 24) also give NULL.  The strict
    shape is checked by one regex; the conversion is Spark's own string to
    timestamp cast (no formatter, no exceptions), with 'Z' appended when the
    text has no offset so that the session time zone never applies.
    """
    t = F.trim(_c(c))
    zoned = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")  # in a text of the right shape
    text = F.when(zoned, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_TS_TEXT), text.try_cast("timestamp"))


def micros(c) -> Column:
    return F.unix_micros(_c(c))


def utc_days(c) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC."""
    return F.floor(F.unix_micros(_c(c)) / F.lit(86_400_000_000)).cast("int")


def utc_date(c) -> Column:
    return F.date_from_unix_date(utc_days(c))


def utc_hour(c) -> Column:
    return F.pmod(F.floor(F.unix_micros(_c(c)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(c) -> Column:
    """Monday = 0 … Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_days(c) + F.lit(3), F.lit(7)).cast("int")


def utc_month(c) -> Column:
    return F.month(utc_date(c)).cast("int")


def hour_band(hour) -> Column:
    """Hour of day → night (<6), morning (<12), afternoon (<18), evening."""
    h = _c(hour)
    return (F.when(h < 6, "night").when(h < 12, "morning")
            .when(h < 18, "afternoon").when(h.isNotNull(), "evening"))


def closure_flag(c) -> Column:
    """Road-closure text → boolean: trimmed upper text TRUE or 1."""
    return F.coalesce(F.upper(F.trim(_c(c))).isin("TRUE", "1"), F.lit(False))


def truthy_int(c) -> Column:
    """Authentication text → 0/1: lower text yes, true, 1 or t."""
    return F.coalesce(F.lower(_c(c)).isin("yes", "true", "1", "t"), F.lit(False)).cast("int")


def md5_bucket(c, salt: str = "", mod: int = 100) -> Column:
    """First 8 hex digits of md5(decimal id text + salt) as an integer, modulo ``mod``."""
    txt = _c(c).cast("string")
    if salt:
        txt = F.concat(txt, F.lit(salt))
    return (F.conv(F.substring(F.md5(txt), 1, 8), 16, 10).cast("long") % F.lit(mod)).cast("int")


def md5_hex(c) -> Column:
    return F.md5(_c(c).cast("string"))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; null if a coordinate is."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1.0, 1.0).otherwise(a)))


def null_if_zero_or_nan(c) -> Column:
    x = _c(c)
    return F.when(~F.isnan(x) & (x != 0.0), x)


def duration_hours(start, end) -> Column:
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_HOUR))


def clip(x, lo: float, hi: float) -> Column:
    """Clip keeping NULL as NULL (``greatest`` alone would turn NULL into ``lo``)."""
    v = _c(x)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))
