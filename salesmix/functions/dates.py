"""Time-zone-independent date parsing from string columns, date components and file names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    expr,
    left,
    lit,
    make_date,
    nullifzero,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    trim,
    try_element_at,
    try_make_timestamp_ntz,
    when,
)

from salesmix.functions.text import trim_and_lower_ascii
from salesmix.schemas import InputError

# English month names used by the exports, sheets and reports, regardless of locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# The lookaheads reject most positions before the alternation is evaluated.
_MONTH_NAME_PATTERN = f"(?i)(?=[jfmasond][aepuco])({'|'.join(MONTH_NAMES)})"
_STANDALONE_YEAR = r"(?=[12])(?<!\d)((?:19|20)\d\d)(?!\d)"
_MONTH_FIRST_DATE = r"^(\d\d?)/(\d\d?)/(\d{4})(?=[ T]|\z)"

# Default date formats for the exports. Jobs can override them.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")

# Regex capture group for each date format field.
_FIELD_PATTERNS = {
    "yyyy": r"((?!0000)\d{4})",
    "MMM": f"((?i:{'|'.join(f'{month}|{month[:3]}' for month in MONTH_NAMES)}))",
    "M": r"(\d\d?)",
    "d": r"(\d\d?)",
}
_FORMAT_TOKEN_PATTERN = re.compile("y+|M+|d+|.", re.DOTALL)


def check_date_formats(formats: Sequence[str]) -> None:
    """Raise `InputError` if `formats` is empty or any lacks exactly one yyyy, M or MMM, and d."""
    valid_fields = (["M", "d", "yyyy"], ["MMM", "d", "yyyy"])
    invalid = [
        repr(fmt)
        for fmt in formats
        if sorted(_extract_format_fields(fmt)) not in valid_fields
    ]
    if invalid or not formats:
        raise InputError(
            f"date formats that cannot be understood: {', '.join(invalid) or 'none'}"
        )


def parse_date(column: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string's leading date with the first matching format, or return null if invalid.

    A time suffix after a space or a T is ignored, so a UTC offset never shifts the date.
    """
    if tuple(formats) == DATE_FORMATS:
        return _parse_default_formats(column)
    return parse_date_with_format(column, formats)["date"]


def parse_date_with_format(column: str, formats: Sequence[str]) -> Column:
    """Like `parse_date`, but return a struct of the `date` and the matching `date_format`.

    In a format, yyyy matches four digits, M and d match one or two, and MMM matches a full or
    three-letter English month name, ignoring case. Other characters are literals. Both fields
    are null if no format matches, and Spark evaluates only the selected field.
    """
    check_date_formats(formats)
    dates_by_format = {fmt: _parse_single_format(trim(column), fmt) for fmt in formats}
    matches = (when(date.isNotNull(), fmt) for fmt, date in dates_by_format.items())
    return struct(
        coalesce(*dates_by_format.values()).alias("date"),
        coalesce(*matches).alias("date_format"),
    )


def _extract_format_fields(date_format: str) -> list[str]:
    return [
        token
        for token in _FORMAT_TOKEN_PATTERN.findall(date_format)
        if token[0] in "yMd"
    ]


def _parse_single_format(text: Column, date_format: str) -> Column:
    tokens = _FORMAT_TOKEN_PATTERN.findall(date_format)
    body = "".join(
        _FIELD_PATTERNS.get(token) or f"\\x{{{ord(token):x}}}" for token in tokens
    )
    pattern = rf"^{body}(?=[ T]|\z)"
    groups = {
        field: group
        for group, field in enumerate(_extract_format_fields(date_format), start=1)
    }
    # Spark's cast parses yyyy-M-d and ignores anything after a space or a T.
    if date_format == "yyyy-M-d":
        normalized = text
    elif "M" in groups:
        normalized = regexp_replace(text, pattern, "${yyyy}-${M}-${d}".format(**groups))
    else:
        parts = {
            field: regexp_extract(text, pattern, group)
            for field, group in groups.items()
        }
        month_abbrs = lit([month[:3].lower() for month in MONTH_NAMES])
        month = array_position(
            month_abbrs, trim_and_lower_ascii(left(parts["MMM"], lit(3)))
        )
        normalized = concat_ws("-", parts["yyyy"], month, parts["d"])
    return when(text.rlike(pattern), normalized.try_cast("date"))


def _parse_default_formats(column: str) -> Column:
    """Parse dates in `DATE_FORMATS`, using at most one regex per value."""
    text = trim(column)
    reordered = regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    year_first = when(substring(text, 5, 1) == "-", text).when(
        text.rlike(_MONTH_FIRST_DATE), reordered
    )
    # Spark's cast accepts partial dates such as "2019-01". Appending a T makes the day required.
    date = concat(year_first, lit("T")).try_cast("date")
    return when(date.between("0001-01-01", "9999-12-31"), date)


def month_number(name: Column) -> Column:
    """Map a full English month name (trimmed, case-insensitive) to 1-12, or null if unknown."""
    entries = ", ".join(
        f"'{month.lower()}', {n}" for n, month in enumerate(MONTH_NAMES, start=1)
    )
    return try_element_at(expr(f"map({entries})"), trim_and_lower_ascii(name))


def date_from_parts(year: Column, month: Column, day: Column | int = 1) -> Column:
    """Build a date from a year, a month name and a day, or return null if the date is invalid."""
    zero = lit(0)
    valid_year = when(year.between(1, 9999), year)
    timestamp = try_make_timestamp_ntz(
        valid_year, month_number(month), lit(day), zero, zero, zero
    )
    return timestamp.cast("date")


def parse_month_from_filename(column: str) -> Column:
    """Return the first day of the month found in a file name, or null.

    The month is the first full month name, matched case-insensitively and even inside a word. The
    year is the first 19xx or 20xx with no adjacent digits.
    """
    year = regexp_extract(column, _STANDALONE_YEAR, 1)
    month = month_number(regexp_extract(column, _MONTH_NAME_PATTERN, 1))
    # The leading zero turns "no match" into year 0 without the cost of a failed cast.
    return make_date(nullifzero(concat(lit("0"), year).cast("int")), month, lit(1))


def month_start(column: str = "date") -> Column:
    """Truncate a date to its month, aliased as `month_start`, the jobs' monthly grouping key."""
    return expr(f"trunc({column}, 'month') AS month_start")


def month_name(column: str) -> Column:
    """Return the full English month name of a date."""
    names = ", ".join(f"'{month}'" for month in MONTH_NAMES)
    return expr(f"elt(month({column}), {names})")


def month_index(column: str) -> Column:
    """Return a sequential month index, for windows and gaps that span year boundaries."""
    return expr(f"year({column}) * 12 + month({column}) - 1")


def report_date(column: str) -> Column:
    """Format a date as MM/dd/yyyy for the reports."""
    return expr(
        f"concat(lpad(month({column}), 2, '0'), '/', lpad(day({column}), 2, '0'), '/',"
        f" lpad(year({column}), 4, '0'))"
    )
