"""Column expressions shared by every job.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored timestamps are text in one of two UTC forms: ISO 8601 with an
# offset ("2024-01-06T23:59:59+00:00", optionally with microseconds) or
# the database's "2024-01-06 23:59:59".
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Sentiment labels and the sign each one gives the model's confidence.
POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"
SENTIMENT_LABELS = (NEGATIVE, NEUTRAL, POSITIVE)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str | Column) -> Column:
    """Parse stored timestamp text as a UTC instant; anything else is NULL.

    The plain form carries no offset, so the session time zone must be UTC
    (see ``reviewlens.session.use_utc``).
    """
    c = col_of(text)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN)),
        F.try_to_timestamp(c, F.lit(PLAIN_PATTERN)),
    )


def utc_day(text: str | Column) -> Column:
    """UTC calendar date of stored timestamp text."""
    return F.to_date(utc_instant(text))


def utc_text(instant: str | Column) -> Column:
    """Render an instant in the stored form 'YYYY-MM-DDTHH:MM:SS+00:00'."""
    return F.date_format(col_of(instant), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def signed_sentiment(label: str | Column = "sentiment_label",
                     score: str | Column = "sentiment_score") -> Column:
    """+score for positive, 0 for neutral, -score for negative, else NULL.

    Labels compare as exact text; a NULL score gives NULL for every label.
    """
    lab, sc = col_of(label), col_of(score)
    return (F.when(lab == POSITIVE, sc)
            .when(lab == NEUTRAL, sc * F.lit(0.0))
            .when(lab == NEGATIVE, -sc)
            .cast("double"))


def pct(mean: Column, digits: int | None = 1, half_even: bool = False) -> Column:
    """100 x a mean, rounded (halves away from zero unless ``half_even``)."""
    v = mean * F.lit(100.0)
    if digits is None:
        return v
    return F.bround(v, digits) if half_even else F.round(v, digits)


def rounded(v: Column, digits: int, half_even: bool = False) -> Column:
    return F.bround(v, digits) if half_even else F.round(v, digits)


def flag_to_bool(c: str | Column) -> Column:
    """0/1 integer flag to BOOLEAN: 0 is false, other numbers true, NULL kept."""
    return col_of(c) != F.lit(0)


def bool_to_flag(c: str | Column, null_as: int | None = 0) -> Column:
    """BOOLEAN to a 0/1 BIGINT; NULL becomes ``null_as``."""
    v = col_of(c).cast("bigint")
    return v if null_as is None else F.coalesce(v, F.lit(null_as).cast("bigint"))


def week_start(day: str | Column, first_day: str = "monday") -> Column:
    """The first day of the week holding ``day``; weeks start Monday or Sunday."""
    d = col_of(day)
    if first_day.lower() == "monday":
        return F.trunc(d, "week")
    if first_day.lower() == "sunday":
        # dayofweek: Sunday = 1 ... Saturday = 7
        return F.date_sub(d, F.dayofweek(d) - 1)
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {first_day!r}")


def hours(minutes: str | Column) -> Column:
    return col_of(minutes).cast("double") / F.lit(60.0)
