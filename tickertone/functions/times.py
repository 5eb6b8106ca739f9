"""Expressions for parsing, formatting and bucketing wall-clock timestamps.

None of these use the session time zone, so a time in a daylight saving gap is preserved.
Malformed or invalid timestamps return null instead of failing the job.
"""

MONTHS = (
    "array('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')"
)

# Timestamp formats used by the three feeds.
_BAR_TIME = r"r'^[A-Za-z]{3}-\d\d-\d\d \d\d:\d\d\z'"
_NEWS_TIME = r"r'(?i)^(?:(today|[a-z]{3}-\d\d?-\d\d)[\s\h]+)?(0?[1-9]|1[0-2]):([0-5]\d)([ap])m\z'"
_ISO_TIME = r"r'^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(?:Z|[+-]\d\d:\d\d)?\z'"
_MONTH_FIRST_TIME = r"r'^(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?):(\d\d):([0-5]\d)\z'"


def _parse_number(text: str) -> str:
    """Parse an int. Empty strings are common, so null them first to avoid costly cast exceptions."""
    return f"try_cast(nullif({text}, '') AS INT)"


def _parse_short_datetime(date_text: str, hour: str, minute: str) -> str:
    """Build a timestamp from a date like ``Apr-05-24``. Years 69 to 99 are 19xx, others 20xx."""
    month, day, year = (f"split_part({date_text}, '-', {part})" for part in (1, 2, 3))
    return (
        f"try_make_timestamp_ntz(1969 + pmod({_parse_number(year)} - 69, 100), "
        f"int(array_position({MONTHS}, lower({month}))), {_parse_number(day)}, {hour}, {minute}, 0)"
    )


def parse_bar_time(text: str) -> str:
    """Read exactly the form ``Apr-05-24 09:30``, in any case."""
    hour = _parse_number(f"substr({text}, 11, 2)")
    minute = _parse_number(f"substr({text}, 14, 2)")
    timestamp = _parse_short_datetime(f"substr({text}, 1, 9)", hour, minute)
    return f"CASE WHEN {text} RLIKE {_BAR_TIME} THEN {timestamp} END"


def format_short_time(timestamp: str) -> str:
    """Format a timestamp like ``Apr-05-24 21:30``, omitting seconds."""
    time_parts = (
        f"lpad(hour({timestamp}), 2, '0'), ':', lpad(minute({timestamp}), 2, '0')"
    )
    return f"concat(date_format(date({timestamp}), 'MMM-dd-yy '), {time_parts})"


def parse_sheet_time(text: str) -> str:
    """Read ``2024-04-05 09:30:00`` or ``4/5/2024 9:30:00``; a zone is dropped, not applied."""
    month, day, year, hour, minute, second = (
        _parse_number(f"regexp_extract({text}, {_MONTH_FIRST_TIME}, {group})")
        for group in range(1, 7)
    )
    return f"""CASE
        WHEN {text} RLIKE {_ISO_TIME} THEN try_cast(substr({text}, 1, 19) AS TIMESTAMP_NTZ)
        WHEN {text} RLIKE {_MONTH_FIRST_TIME}
            THEN try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second})
        END"""


def news_day_text(text: str) -> str:
    """The day in ``Apr-03-24 11:15PM`` or ``Today 09:30AM``; empty for a bare ``9:30AM``."""
    return f"regexp_extract({text}, {_NEWS_TIME}, 1)"


def parse_news_day(day_text: str, today: str) -> str:
    """Parse ``Apr-03-24`` or ``Today`` as a date."""
    explicit_date = _parse_short_datetime(day_text, "0", "0")
    return f"date(CASE WHEN lower({day_text}) = 'today' THEN {today} ELSE {explicit_date} END)"


def parse_news_clock(text: str) -> str:
    """Parse the 12-hour time in a news timestamp as an interval since midnight."""
    hour, minute, am_pm = (
        f"regexp_extract({text}, {_NEWS_TIME}, {group})" for group in (2, 3, 4)
    )
    hour_24 = f"{_parse_number(hour)} % 12 + if({am_pm} IN ('P', 'p'), 12, 0)"
    return f"make_dt_interval(0, {hour_24}, {_parse_number(minute)})"


def floor_time(timestamp: str, minutes: int, offset_minutes: int = 0) -> str:
    """Floor ``timestamp`` to its bucket start; buckets begin ``offset_minutes`` after midnight."""
    if minutes <= 0 or 24 * 60 % minutes:
        raise ValueError(f"Slots of {minutes} minutes do not divide a day.")
    if (minutes, offset_minutes) == (24 * 60, 0):
        return f"CAST(date({timestamp}) AS TIMESTAMP_NTZ)"
    remainder = f"pmod(hour({timestamp}) * 60 + minute({timestamp}) - {offset_minutes:d}, {minutes:d})"
    return f"({timestamp} - make_dt_interval(0, 0, {remainder}, extract(SECOND FROM {timestamp})))"


def hours_before(timestamp: str, hours: int) -> str:
    """Subtract ``hours`` from ``timestamp`` to get the start of a lookback window."""
    return f"({timestamp} - INTERVAL {hours:d} HOURS)"


def forecast_day(day: str) -> str:
    """Return the second business day on or after ``day``, ignoring holidays.

    Monday through Thursday map to the next day, Friday to Monday, and weekends to Tuesday.
    """
    days_ahead = (
        f"CASE weekday({day}) WHEN 4 THEN 3 WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END"
    )
    return f"date_add({day}, {days_ahead})"


def as_utc_timestamp(timestamp: str) -> str:
    """Interpret a TIMESTAMP_NTZ as UTC, because watermarks require a TIMESTAMP column."""
    since_epoch = f"{timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    return f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(20, 6)))"
