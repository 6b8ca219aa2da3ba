"""Shared DuckDB SQL fragments. Timestamps are returned as timezone-naive UTC."""


def utc(time: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({time}))"


def local_day(time: str) -> str:
    """Return SQL for a timestamp's local date at UTC+05:30."""
    return f"CAST({utc(time)} + INTERVAL 330 MINUTE AS DATE)"


def local_month(time: str) -> str:
    """Return SQL for the first day of a timestamp's month at UTC+05:30."""
    return f"CAST(date_trunc('month', {local_day(time)}) AS DATE)"


def window_start(time: str) -> str:
    """Return SQL for the start of the three-day window containing a timestamp."""
    return (
        f"time_bucket(INTERVAL 72 HOUR, {utc(time)}, TIMESTAMP '2026-07-31 18:30:00')"
    )


def valid(latitude: str, longitude: str) -> str:
    """Return a SQL predicate checking that both coordinates are in range and non-zero."""
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return f"({in_range} AND 0 NOT IN ({latitude}, {longitude}))"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


SPACE = r"[\t-\r\x{85}\pZ]"
PLACEHOLDERS = "('', 'yes', 'no', 'true', 'false', 'null', 'none', 'n/a', 'na')"

CONFIGURED_REQUESTS = """(
    SELECT * FROM request_logs
    WHERE created_at IS NOT NULL
      AND api_type IN (SELECT api_type FROM api_types WHERE feed = 'request'))"""

LOCATED_SUBMISSIONS = rf"""(
    SELECT survey_id, server_created_at,
           TRY_CAST(pair.y AS DOUBLE) AS latitude, TRY_CAST(pair.x AS DOUBLE) AS longitude
    FROM (SELECT *, regexp_extract(content, '(-?\d{{1,2}}\.\d+),[\t-\r ]*(-?\d{{1,3}}\.\d+)',
                                   ['y', 'x']) AS pair
          FROM submissions)
    WHERE {valid("latitude", "longitude")})"""
