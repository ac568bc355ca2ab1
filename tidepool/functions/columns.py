"""Scalar column expressions used across jobs.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation and is safe under ANSI mode (``try_`` variants wherever
a bad value could otherwise raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age) -> Column:
    """Under 30 'young', under 60 'middle_aged', anything else 'senior'.

    A NULL age falls through to 'senior', as in the original listening report.
    """
    a = _col(age)
    return (F.when(a < 30, F.lit("young"))
            .when(a < 60, F.lit("middle_aged"))
            .otherwise(F.lit("senior")))


# Time-of-day periods by hour of day, as the listening report names them.
TIME_PERIODS = [
    ("morning", 6, 11),
    ("noon", 12, 13),
    ("afternoon", 14, 17),
    ("evening", 18, 21),
    ("late_night", 1, 5),
]
NIGHT_HOURS = (22, 23, 0)
LISTEN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def time_period(listen_time) -> Column:
    """Period of a 'yyyy-MM-dd HH:mm:ss' text; any other form is 'unknown'.

    Validity comes from a strict parse of the whole text; the hour is read from the
    text itself so the session time zone cannot shift it.
    """
    s = _col(listen_time)
    valid = F.try_to_timestamp(s, F.lit(LISTEN_TIME_FORMAT)).isNotNull()
    hour = F.substring(s, 12, 2).try_cast("int")
    expr = F.when(~valid | hour.isNull(), F.lit("unknown"))
    for name, lo, hi in TIME_PERIODS:
        expr = expr.when(hour.between(lo, hi), F.lit(name))
    expr = expr.when(hour.isin(*NIGHT_HOURS), F.lit("night"))
    return expr.otherwise(F.lit("unknown"))


# Right-closed age bins: (0, 12] child, (12, 18] teen, (18, 60] adult, (60, inf) senior.
AGE_BANDS = [(0, 12, "child"), (12, 18, "teen"), (18, 60, "adult"), (60, None, "senior")]


def right_closed_bins(x, bins=AGE_BANDS) -> Column:
    """Label of the right-closed bin ``(lo, hi]`` holding x; NULL outside all bins."""
    c = _col(x)
    expr = None
    for lo, hi, label in bins:
        cond = c > lo if hi is None else (c > lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def round_half_even(x, places: int) -> Column:
    """Round the scaled binary value half to even: ``rint(x * 10^d) / 10^d``.

    This is how NumPy and pandas round, which differs from ``bround`` on values such
    as 1.015 whose decimal text is a tie but whose binary value is not.
    """
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def equals_flag(x, value: str) -> Column:
    """1 when x equals value exactly, else 0 (NULL included)."""
    return F.when(_col(x) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def code_map(x, mapping: dict) -> Column:
    """Look a value up in a literal map; unmapped values and NULL give NULL."""
    m = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    return F.try_element_at(m, _col(x))


def _norm_type(t) -> Column:
    return F.lower(F.rtrim(_col(t)))


def is_exam(assessment_type) -> Column:
    """Exam when the type, case ignored and trailing spaces dropped, is 'exam'."""
    return F.coalesce(_norm_type(assessment_type) == F.lit("exam"), F.lit(False))


def is_coursework(assessment_type) -> Column:
    """Any other non-NULL type is coursework; a NULL type is neither."""
    t = _col(assessment_type)
    return t.isNotNull() & ~is_exam(t)


def utc_day(ts=None, epoch_seconds=None) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    secs = _col(epoch_seconds) if epoch_seconds is not None else F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


_WS = r"(?U)^\s+|\s+$"


def strip_ws(x) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(_col(x), F.lit(_WS), F.lit(""))
