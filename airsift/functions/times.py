"""Date and time expressions. Sensor timestamps have no time zone, so nothing here depends on the session time zone."""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
UTC_NOW = "convert_timezone('UTC', localtimestamp())"

# Sensor timestamp format, dd-MM-yyyy HH:mm. Year 0 is rejected because it is not a valid calendar year.
_TIMESTAMP_PATTERN = r"^\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d\z"


def parse_event_time(text: str) -> str:
    """Parse ``dd-MM-yyyy HH:mm`` as a timestamp; null for any other format and for invalid dates."""

    def extract_int(start: int, length: int) -> str:
        return f"try_cast(substr({text}, {start}, {length}) AS INT)"

    day = extract_int(1, 2)
    month = extract_int(4, 2)
    year = extract_int(7, 4)
    hour = extract_int(12, 2)
    minute = extract_int(15, 2)
    parsed = f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0)"
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', {parsed}, NULL)"


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def epoch_hour(timestamp: str) -> str:
    """Convert a timestamp to whole hours since the Unix epoch, so consecutive hours differ by one."""
    return f"(unix_date({day_of(timestamp)}) * 24 + hour({timestamp}))"


def hour_start(hours_since_epoch: str) -> str:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return f"({EPOCH} + make_dt_interval(0, {hours_since_epoch}))"


def seconds_between(start: str, end: str) -> str:
    """Compute the exact duration from ``start`` to ``end``, in decimal seconds."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def period_labels(day: str) -> str:
    """Explode a date into its day, month and all-time reporting periods, as ``grain`` and ``period_label``."""
    date_string = f"CAST({day} AS STRING)"
    return f"stack(3, 'day', {date_string}, 'month', left({date_string}, 7), 'all', 'all') AS (grain, period_label)"
