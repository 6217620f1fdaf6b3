"""Column expressions for parsing scraped and exported fields.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Lenient parsing (``try_*``) turns malformed text into NULL; strict parsing raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """``''`` (after trimming) becomes NULL."""
    c = _c(col)
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def build_url(path: Column | str, origin: str) -> Column:
    """Prefix a site-relative link with the site origin."""
    return F.concat(F.lit(origin), _c(path))


def schedule_url(season_url: Column | str) -> Column:
    """Replace everything after the last ``/`` with ``schedule/``."""
    return F.regexp_replace(_c(season_url), r"/[^/]*$", "/schedule/")


def id_from_href(href: Column | str, prefix: str) -> Column:
    """The path segment right after ``prefix`` (e.g. ``/en/matches/``); NULL when absent."""
    pattern = _regex_quote(prefix) + r"([^/?#]+)"
    return F.nullif(F.regexp_extract(_c(href), pattern, 1), F.lit(""))


def parse_score(score: Column | str, side: int) -> Column:
    """Goals of one side (1 = home, 2 = away): the integers right before and after the en dash.

    Shoot-out counts in parentheses are ignored: ``(4) 1–1 (3)`` gives 1 and 1.
    """
    pattern = r"(\d+)\s*" + EN_DASH + r"\s*(\d+)"
    return F.nullif(F.regexp_extract(_c(score), pattern, side), F.lit("")).try_cast("int")


def has_played_score(score: Column | str) -> Column:
    """True when the text holds a ``digits–digits`` score."""
    return F.coalesce(_c(score).rlike(r"\d" + EN_DASH + r"\d"), F.lit(False))


def shootout_counts(score: Column | str, side: int) -> Column:
    """Shoot-out kicks of ``(p) h–a (q)``: side 1 gives p, side 2 gives q; NULL otherwise."""
    pattern = r"^\s*\((\d+)\)\s*\d+\s*" + EN_DASH + r"\s*\d+\s*\((\d+)\)\s*$"
    return F.nullif(F.regexp_extract(_c(score), pattern, side), F.lit("")).try_cast("int")


def relabel_on_keyword(col: Column | str, keyword: str, label: str) -> Column:
    """``label`` where the text contains ``keyword`` (case-sensitive), else the text."""
    c = _c(col)
    return F.when(c.contains(keyword), F.lit(label)).otherwise(c)


def strip_last_token(col: Column | str, enabled: Column | bool = True) -> Column:
    """Remove the last space and everything after it, where ``enabled`` holds."""
    c = _c(col)
    cond = enabled if isinstance(enabled, Column) else F.lit(enabled)
    return F.when(cond & c.contains(" "), F.regexp_replace(c, r" [^ ]*$", "")).otherwise(c)


def base_minute(col: Column | str) -> Column:
    """Drop added time: ``90+4`` is 90; blank or malformed gives NULL."""
    head = F.trim(F.substring_index(_c(col), "+", 1))
    return F.floor(head.try_cast("double")).try_cast("int")


def ends_with_penalty(col: Column | str) -> Column:
    return F.coalesce(F.rtrim(_c(col)).endswith("(pen)"), F.lit(False))


def cut_at_paren(col: Column | str) -> Column:
    """Text before the first ``(``, trimmed."""
    return F.trim(F.substring_index(_c(col), "(", 1))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; NULL when either is NULL (unlike ``concat_ws``)."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def initials(first: Column | str, last: Column | str) -> Column:
    """First letter of each name; NULL when either name is missing."""
    return F.concat(F.substring(_c(first), 1, 1), F.substring(_c(last), 1, 1))


def last_token(col: Column | str, sep: str = ", ") -> Column:
    """Text after the last ``sep``, or the whole text when it has none."""
    return F.substring_index(_c(col), sep, -1)


def first_token(col: Column | str, sep: str = ", ") -> Column:
    """Text before the first ``sep``, or the whole text when it has none."""
    return F.substring_index(_c(col), sep, 1)


def split_part_at(col: Column | str, sep: str, index: int) -> Column:
    """Part ``index`` (0-based) of a split at the first ``sep`` only; NULL when missing."""
    parts = F.split(_c(col), _regex_quote(sep), 2)
    return F.get(parts, index)


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def clock_to_minutes(col: Column | str) -> Column:
    """``m:ss`` to minutes as double (``59:30`` is 59.5); text without a colon is whole minutes."""
    c = F.trim(_c(col))
    minutes = F.substring_index(c, ":", 1).try_cast("double")
    seconds = F.when(c.contains(":"), F.substring_index(c, ":", -1).try_cast("double")).otherwise(F.lit(0.0))
    return F.when(c == "", F.lit(None)).otherwise(minutes + seconds / 60.0)


def date_from_filename(path: Column | str) -> Column:
    """The ISO date between the last ``_`` and the extension of a file name."""
    return F.try_to_date(F.regexp_extract(_c(path), r"_(\d{4}-\d{2}-\d{2})(?:\.[^/_]*)?/?$", 1), "yyyy-MM-dd")


def to_int(col: Column | str, strict: bool = False) -> Column:
    """Text to integer. Goes through double and rounds, so ``'12.0'`` is 12; blank is NULL."""
    c = blank_to_null(F.trim(_c(col).cast("string")))
    if strict:
        return F.round(c.cast("double")).cast("int")
    return F.round(c.try_cast("double")).try_cast("int")


def to_double(col: Column | str, strict: bool = False) -> Column:
    c = blank_to_null(F.trim(_c(col).cast("string")))
    return c.cast("double") if strict else c.try_cast("double")


def parse_date(col: Column | str, formats: list[str]) -> Column:
    """First format that parses, as a date; NULL when none does."""
    c = _c(col)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def parse_timestamp(col: Column | str, fmt: str, strict: bool = False) -> Column:
    c = _c(col)
    if strict:
        return F.to_timestamp_ntz(c, F.lit(fmt))
    # read as UTC and counted from the epoch, so that no clock change of the session's zone can move it
    at = F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit(fmt + " XXX"))
    seconds = (F.unix_micros(at) / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a timestamp (Spark's TIME type is not enabled by default)."""
    return F.date_format(_c(ts), "HH:mm:ss")


def date_parts(date: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date column, as named expressions."""
    d = _c(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d),
        "day_name": F.date_format(d, "EEEE"),
        "day_number": F.dayofyear(d),
        "year_month": F.date_format(d, "yyyy-MM"),
    }


def date_series(start: Column | str, end: Column | str, inclusive: bool = True) -> Column:
    """Array of consecutive days from ``start`` to ``end``; empty when ``end < start``."""
    s, e = _c(start), _c(end)
    days = F.sequence(s, e, F.expr("INTERVAL 1 DAY"))
    seq = F.when(e >= s, days).otherwise(F.array().cast("array<date>"))
    if inclusive:
        return seq
    return F.filter(seq, lambda d: d < e)


def run_timestamp(as_of=None) -> Column:
    """One load time for a whole batch: the given value, else the session's local timestamp."""
    return F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()


def normalized_name(col: Column | str) -> Column:
    """Trimmed, inner white-space runs made one space, case-folded, Unicode NFC."""
    from scorelake.functions.text import normalize_name

    return normalize_name(_c(col))
