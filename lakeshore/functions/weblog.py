"""Column expressions for web server access logs in combined log format.

A line is matched against one whole-line pattern; its groups are
1 client address, 2 ident, 3 user, 4 request time, 5 request line,
6 status, 7 bytes, 8 referrer, 9 user agent, and any trailing text is allowed.
Java regular expressions treat ``\\d``, ``\\w`` and ``\\s`` as ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The combined-log pattern: client, ident, user, [time zone], "request", status, bytes, "referrer", "agent".
COMBINED_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)

# Request time as written in the log, e.g. 01/Mar/2024:00:01:14 -0500.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


# The nine groups in order.
LOG_FIELDS = ["client", "identity", "user", "request_time", "request", "status", "bytes", "referrer", "agent"]


def parse_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Add ``matched`` and the nine groups as text columns, '' on lines the pattern rejects.

    The pattern runs once per line: a match is replaced by its groups, one per
    text line, which a stored log line cannot hold itself.  ``explode`` of the
    one array makes it a row of its own, so that filters and fields taken from
    it do not run the pattern again.
    """
    groups = "".join(f"\n${k}" for k in range(1, len(LOG_FIELDS) + 1))
    found = F.split(F.regexp_replace(F.col(line), COMBINED_LOG_PATTERN, groups), "\n", -1)
    split = lines.select("*", F.explode(F.array(found)).alias("_groups"))
    matched = (F.size("_groups") == len(LOG_FIELDS) + 1) & (F.get("_groups", F.lit(0)) == "")
    fields = [F.when(matched, F.get("_groups", F.lit(k))).otherwise("").alias(name) for k, name in enumerate(LOG_FIELDS, 1)]
    return split.select(*lines.columns, matched.alias("matched"), *fields)


def log_time(request_time: Column | str = "request_time") -> Column:
    """The request time as a timestamp instant; null when it is not a valid date."""
    raw = F.regexp_replace(F.col(request_time) if isinstance(request_time, str) else request_time, r"\s", " ")
    return F.try_to_timestamp(raw, F.lit(LOG_TIME_FORMAT))


def log_bytes() -> Column:
    """The bytes sent as a long; '-' or any non-number gives null."""
    return F.col("bytes").try_cast("bigint")


def utc_hour(ts: Column) -> Column:
    """Truncate an instant to its UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
