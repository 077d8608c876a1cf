"""Parsing of raw text fields into typed columns.

Every function here returns a Column built from Spark SQL built-ins, so the
parsing stays inside whole-stage code generation and never throws under ANSI
mode: invalid input becomes null and is routed to a rejects output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DAY_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
DIGITS = r"^[0-9]+\z"
LAST_MS = 253_402_300_799_999      # the end of year 9999, which timestamps reach


# White space removed around fields: Java's \s class (blank, tab, newlines, form feed, VT).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text is null or only white space."""
    return col.isNull() | (strip_ws(col) == "")


def parse_wall_clock(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (after trimming) naming a real time, else null.

    One anchored pattern check, then fixed-offset fields fed to
    ``try_make_timestamp_ntz``: the result is zone-free (independent of the
    session time zone) and an impossible date such as Feb 30 gives null.
    """
    text = strip_ws(col)

    def num(pos: int, width: int) -> Column:
        return F.substring(text, pos, width).cast("int")

    # make_timestamp would roll second 60 into the next minute; it is not a real time.
    return F.when(
        text.rlike(WALL_CLOCK_PATTERN) & (num(18, 2) < 60),
        F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2),
                                 F.substring(text, 18, 2).cast("decimal(8,6)")),
    )


def parse_day(col: Column) -> Column:
    """A 'yyyy-MM-dd' text naming a real calendar day, else null."""
    return F.when(col.rlike(DAY_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def parse_id_list(col: Column) -> Column:
    """Split a comma list into ids.

    Tokens are trimmed; tokens that are not digits only are dropped; order
    and repeats are kept. A null list stays null; a list with no valid token
    becomes an empty array.
    """
    tokens = F.transform(F.split(col, ","), strip_ws)
    digits = F.filter(tokens, lambda t: t.rlike(DIGITS))
    return F.when(col.isNotNull(),
                  F.filter(F.transform(digits, lambda t: t.try_cast("bigint")),
                           lambda x: x.isNotNull()))


def no_id(col: Column) -> Column:
    """Raw ids use -1 for 'none'; map it to null."""
    return F.when(col != -1, col)


def epoch_ms_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def instant_day(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP column, independent of the session zone."""
    return epoch_ms_day(F.unix_millis(ts))


def split_click_fields(value: Column) -> dict[str, Column]:
    """Split a five-field click line ``<epoch ms> <area> <city> <user> <ad>``.

    Returns the trimmed text, the field array and the reason the line fails,
    null when it is valid. Splitting is on single spaces, so a doubled blank
    gives an empty field; fields beyond the fifth are ignored.
    """
    text = strip_ws(value)
    fields = F.split(text, " ")
    n = F.size(fields)

    def field(i: int) -> Column:
        return F.get(fields, i)

    whole = field(0).try_cast("bigint")
    ms = F.when(whole <= LAST_MS, whole)
    bad_field = (
        (field(1) == "") | (field(2) == "")
        | ~field(3).rlike(DIGITS) | ~field(4).rlike(DIGITS)
    )
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(n < 5, F.lit("short"))
        .when(~field(0).rlike(DIGITS) | ms.isNull(),
              F.lit("bad_time"))
        .when(bad_field, F.lit("bad_field"))
    )
    return {
        "text": text, "reason": reason,
        "ms": ms,
        "f2": field(1), "f3": field(2), "f4": field(3), "f5": field(4),
    }
