"""Column expressions: cutoffs, labels, email checks, links and templates.

All run inside the JVM (whole-stage code generation) except
``fold_nickname``, which needs Unicode NFKC normalization that Spark lacks
and is therefore an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MONTHS = 3

_INTEGER = re.compile(r"[+-]?(0|[1-9][0-9]*)")


def inactivity_months(value, default: int = DEFAULT_MONTHS) -> int:
    """The inactivity period as given, or ``default`` when it is not an integer.

    Accepts ints and decimal integer strings without leading zeros, as a web
    form's integer filter would; ``None``, ``"abc"``, ``"3.5"`` and ``"012"``
    give the default. Zero and negative periods are allowed.
    """
    if isinstance(value, bool):
        return default
    if isinstance(value, int):
        return value
    if isinstance(value, str) and _INTEGER.fullmatch(value.strip()):
        return int(value.strip())
    return default


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO string.

    Python datetimes become zoned timestamps in Spark; going through text
    keeps the wall-clock value whatever the session time zone.
    """
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def inactivity_cutoff(months: int, as_of) -> Column:
    """Midnight of ``as_of`` minus ``months`` calendar months.

    ``add_months`` clamps the day to the month's end (May 31 minus 3 months is
    the last day of February). The result is a TIMESTAMP_NTZ literal that
    Catalyst folds into the filter.
    """
    return F.add_months(F.lit(as_date(as_of)), -int(months)).cast("timestamp_ntz")


def has_email(email: Column) -> Column:
    """True when an email is present: not NULL, ``''`` or ``'0'``; no trimming."""
    return F.coalesce(~email.isin("", "0"), F.lit(False))


def activity_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (fraction dropped), or ``NEVER`` when NULL."""
    return F.coalesce(F.substring(ts.cast("string"), 1, 19), F.lit("NEVER"))


def best_name(display_name: Column, nickname: Column) -> Column:
    """The display name unless NULL or empty, else the nickname."""
    return F.when(display_name.isNull() | (display_name == ""), nickname) \
        .otherwise(display_name)


def account_url(base_url: str, nickname: Column, suffix: str = "") -> Column:
    """An account's page: ``base_url/nickname`` plus ``suffix`` (``/all`` is the timeline)."""
    return F.concat(F.lit(base_url.rstrip("/")), F.lit("/"), nickname, F.lit(suffix))


def reminder_subject(template: Column, sender_nickname: Column) -> Column:
    """Subject of a reminder: the template filled with the sender's nickname."""
    return render(template, sender_nickname)


def reminder_body(template: Column, sender_name: Column, sender_nickname: Column,
                  url: Column, footer: Column) -> Column:
    """Body of a reminder: the template filled with the sender's name and nickname and the
    recipient's link, then the footer (nothing when NULL)."""
    return F.concat(render(template, sender_name, sender_nickname, url), F.coalesce(footer, F.lit("")))


def render(template: Column, *args: Column) -> Column:
    """Fill ``%1$s``-style positional placeholders; ``%%`` is a literal ``%``."""
    return F.printf(template, *[F.coalesce(a, F.lit("")) for a in args])


def reminder_headers(target: Column, source: Column, domain: str) -> Column:
    """Mail headers of a reminder: message type, target, source and site."""
    return F.create_map(
        F.lit("type"), F.lit("nudge"),
        F.lit("target"), target,
        F.lit("source"), source,
        F.lit("domain"), F.lit(domain))


def email_domain(email: Column) -> Column:
    """Text after the last ``@``, white space trimmed, lower-cased; NULL without ``@``."""
    tail = F.substring_index(email, "@", -1)
    return F.when(email.contains("@"),
                  F.lower(F.regexp_replace(tail, r"^\s+|\s+$", "")))


def fold_text(s: str | None) -> str | None:
    """Trim white space, NFKC-normalize, then lower-case."""
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s.strip()).lower()


def fold_nickname(col: Column) -> Column:
    """``fold_text`` as an Arrow-batched pandas UDF over ``col``.

    The batch function is defined here and uses only the standard library,
    so Spark ships it to the Python workers by value: executors need no
    copy of this package. The return type is a DataType object because
    parsing a type string needs a Spark session.
    """
    def fold_batch(s: pd.Series) -> pd.Series:
        import unicodedata as ud
        return s.map(lambda v: ud.normalize("NFKC", v.strip()).lower(), na_action="ignore")

    return F.pandas_udf(fold_batch, T.StringType())(col)
