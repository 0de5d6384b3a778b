"""Strict parsers for values in paths, partition specs and catalog metadata.

Malformed values parse to null instead of raising an error, and a null never causes data to expire.
"""

# The value that Hive-style layouts write for a null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# English abbreviations used in metastore creation timestamps.
WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Week id format: a four-digit year followed by a week from 01 to 53.
WEEK_ID_PATTERN = r"\d{4}(?:0[1-9]|[1-4]\d|5[0-3])"

_YEAR_PATTERN = r"(?!0000)\d{4}"


def _when_matches(text: str, pattern: str, value: str) -> str:
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {value} END"


def as_number(text: str) -> str:
    """Parse ASCII digits as an int, returning null on overflow."""
    return _when_matches(text, r"\d+", f"try_cast({text} AS int)")


def as_iso_date(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _when_matches(
        text, rf"{_YEAR_PATTERN}-\d\d-\d\d", f"try_cast({text} AS date)"
    )


def as_date(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` or ``yyyyMMdd`` format."""
    iso_date = f"concat_ws('-', left({text}, 4), substr(replace({text}, '-'), 5, 2), right({text}, 2))"
    return _when_matches(
        text, rf"{_YEAR_PATTERN}(-\d\d-|\d\d)\d\d", f"try_cast({iso_date} AS date)"
    )


def as_catalog_time(text: str) -> str:
    """A real time written like ``Mon Jan 05 14:03:09 UTC 2026``; the weekday need not fit the date."""
    month = f"array_position(split('{MONTHS}', '[|]'), substr({text}, 5, 3))"
    iso_timestamp = (
        f"concat(right({text}, 4), '-', {month}, '-', substr({text}, 9, 11), 'Z')"
    )
    pattern = rf"({WEEKDAYS}) ({MONTHS}) \d\d \d\d:\d\d:\d\d UTC {_YEAR_PATTERN}"
    return _when_matches(text, pattern, f"try_cast({iso_timestamp} AS timestamp)")


def unescaped(text: str) -> str:
    """Decode each ``%XX`` escape in a partition value to the character with that code, in a single pass."""
    escape_pattern = r"%\p{XDigit}{2}"
    character = "chr(int(conv(substr(chunk, 2, 2), 16, 10)))"
    decoded = rf"if(chunk RLIKE r'\A{escape_pattern}', concat({character}, substr(chunk, 4)), chunk)"
    chunks = f"split({text}, r'(?={escape_pattern})')"
    return f"if(contains({text}, '%'), array_join(transform({chunks}, chunk -> {decoded}), ''), {text})"


def iso_week(day: str) -> str:
    """Return the week id of a date: ISO week-year * 100 + ISO week."""
    return f"(extract(YEAROFWEEK FROM {day}) * 100 + weekofyear({day}))"
