"""Web access-log reports.

Every report is a projection of the regex-parsed line followed by one grouped
aggregate, so Spark plans a partial (map-side) aggregate before the shuffle and
a hot user or address (a crawler) never lands whole in one task.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.weblog import (
    COMBINED_LOG_PATTERN,
    log_bytes,
    log_time,
    parse_lines,
    utc_hour,
)
from lakeshore.session import path_exists, read_table, scratch_dir, spread
from lakeshore.sources.files import write_partitioned


def access_log_report_of(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Total bytes and request count per (user, request line).

    Unmatched lines give user '' and uri '' and so form one group.
    """
    parsed = parse_lines(lines.select(line_col), line_col).select("user", F.col("request").alias("uri"), log_bytes().alias("bytes"))
    return parsed.groupBy("user", "uri").agg(
        F.sum("bytes").alias("TotalBytesPerUser"),
        F.count(F.lit(1)).alias("RequestsPerUser"),
    )


def access_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and requests per user and request line over all access-log lines."""
    return access_log_report_of(spread(read_table(spark, tables_dir, "access_log")))


def _matched(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).filter("matched")


def log_top_uris_of(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` request lines with the most bytes; ties broken by uri."""
    per_uri = (
        _matched(lines)
        .select(F.col("request").alias("uri"), log_bytes().alias("bytes"))
        .groupBy("uri")
        .agg(
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
            F.count(F.lit(1)).alias("requests"),
        )
    )
    # limit() before the window turns the sort into a TakeOrderedAndProject top-k,
    # so only k rows ever reach the single-partition rank window.
    top = per_uri.orderBy(F.desc("total_bytes"), F.asc("uri")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_bytes"), F.asc("uri")))
    return top.select(rank.cast("int").alias("rank"), "uri", "total_bytes", "requests")


def log_top_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 request lines that carried the most bytes."""
    return log_top_uris_of(spread(read_table(spark, tables_dir, "access_log")))


def log_hourly_traffic_of(lines: DataFrame) -> DataFrame:
    """Requests, bytes and distinct client addresses per UTC hour."""
    parsed = _matched(lines).select(
        utc_hour(log_time()).alias("hour"),
        "client",
        log_bytes().alias("bytes"),
    )
    return (
        parsed.filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
            F.count_distinct("client").alias("clients"),
        )
    )


def log_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and distinct clients per UTC hour across all servers."""
    return log_hourly_traffic_of(spread(read_table(spark, tables_dir, "access_log")))


def log_status_counts_of(lines: DataFrame) -> DataFrame:
    """Lines and bytes per HTTP status; unmatched lines share the null status."""
    return (
        parse_lines(lines)
        .select(F.col("status").try_cast("int").alias("status"), log_bytes().alias("bytes"))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    )


def log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP status code, unparseable lines counted apart."""
    return log_status_counts_of(spread(read_table(spark, tables_dir, "access_log")))


def unparsed_lines_of(lines: DataFrame) -> DataFrame:
    """Rejected lines per file with their number of occurrences."""
    return (
        parse_lines(lines)
        .filter("not matched")
        .groupBy("log_file", "value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quarantine_unparsed_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it as read back."""
    rejected = unparsed_lines_of(lines)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path)


def log_unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the lines the combined-log pattern rejects, counted per file."""
    lines = spread(read_table(spark, tables_dir, "access_log"))
    return quarantine_unparsed_lines(lines, scratch_dir(spark, "log-quarantine"))


# A longer pause between two requests of a client ends its visit.
SESSION_PAUSE_SECONDS = 1800


def client_sessions_of(lines: DataFrame, pause: int = SESSION_PAUSE_SECONDS) -> DataFrame:
    """Runs of requests of one client address with no pause longer than ``pause`` seconds.

    A crawler may send a third of all requests, so a client's requests are
    never sorted in one task.  They are first added up by slices of time as
    long as the pause, before any row moves; only the slices, 48 a day at most,
    are put in order and joined to sessions.
    """
    requests = _matched(lines).select("client", F.unix_seconds(log_time()).alias("at"), log_bytes().alias("bytes")).filter("at is not null")
    slice_ = F.floor(F.col("at") / pause).alias("slice")
    # No two requests of a slice are more than ``pause`` apart, so a session never ends inside one.
    runs = requests.groupBy("client", slice_).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")
    )
    in_time = Window.partitionBy("client").orderBy("slice")
    new = F.coalesce(F.col("first") - F.lag("last").over(in_time) > pause, F.lit(True))
    numbered = runs.withColumn("new", new.cast("long")).withColumn("session", F.sum("new").over(in_time))
    return numbered.groupBy("client", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"),
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
    ).drop("session")


def log_client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client address, across all files and servers."""
    return client_sessions_of(spread(read_table(spark, tables_dir, "access_log")))


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Tag each row with a unique 64-bit id (partition id in the upper bits)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web log line with its own unique 64-bit id."""
    return with_row_ids(spread(read_table(spark, tables_dir, "access_log")).select("log_file", "value"))


REQUEST_COLUMNS = [
    "log_file string", "client string", "identity string", "user string", "time timestamp", "request string",
    "status int", "bytes int", "referrer string", "agent string", "day date",
]


@dataclass(frozen=True)
class LogStore:
    """Folders of loaded web logs: typed requests by UTC day, rejected lines, and which load of each file counts.

    A load only adds files to the tables and becomes visible with its last
    write, to ``loads``.  Loading a file again therefore replaces its rows on
    all days, even on those it no longer has, and an interrupted load shows nothing.
    """

    root: str

    @property
    def requests(self) -> str:
        return f"{self.root}/requests"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"


def _current_loads(spark: SparkSession, store: LogStore) -> DataFrame:
    loads = spark.read.parquet(store.loads)
    return loads.groupBy("log_file").agg(F.max_by("load", "number").alias("load"))


def load_logs(lines: DataFrame, store: LogStore) -> None:
    """Load the files in ``lines`` (log_file, value): requests by day, and the lines without a valid request or time."""
    spark = lines.sparkSession
    number = spark.read.parquet(store.loads).agg(F.max("number")).first()[0] + 1 if path_exists(spark, store.loads) else 1
    load = F.lit(uuid.uuid4().hex).alias("load")
    parsed = parse_lines(lines.select("log_file", "value")).withColumn("time", log_time())
    valid = F.col("matched") & F.col("time").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    typed = parsed.filter(valid).withColumns({"status": F.col("status").try_cast("int"), "bytes": F.col("bytes").try_cast("int"), "day": day})
    requests = typed.select(*[column.split()[0] for column in REQUEST_COLUMNS], load)
    write_partitioned(requests, store.requests, ["day"], mode="append")
    parsed.filter(~valid).select("log_file", "value", load).write.mode("append").parquet(store.rejected)
    lines.select("log_file", load, F.lit(number).alias("number")).distinct().write.mode("append").parquet(store.loads)


def load_log_file(spark: SparkSession, path: str, log_file: str, store: LogStore) -> None:
    """Load one raw log file under the name ``log_file``, in place of an earlier load of it."""
    load_logs(spark.read.text(path).select(F.lit(log_file).alias("log_file"), "value"), store)


def read_requests(spark: SparkSession, store: LogStore) -> DataFrame:
    """The typed requests of every file's latest load."""
    rows = spark.read.schema(", ".join([*REQUEST_COLUMNS, "load string"])).parquet(store.requests)
    return rows.join(_current_loads(spark, store), ["log_file", "load"], "left_semi").select(*[column.split()[0] for column in REQUEST_COLUMNS])


def read_rejected(spark: SparkSession, store: LogStore) -> DataFrame:
    """The quarantined lines (log_file, value) of every file's latest load."""
    return spark.read.parquet(store.rejected).join(_current_loads(spark, store), ["log_file", "load"], "left_semi").select("log_file", "value")


def access_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw web logs as one typed table by UTC day, with the other lines in quarantine."""
    store = LogStore(scratch_dir(spark, "web-logs"))
    load_logs(spread(read_table(spark, tables_dir, "access_log")), store)
    return read_requests(spark, store)


# DuckDB statements of the same results, used to test the jobs above.
_P = COMBINED_LOG_PATTERN

PARSED_LOG_SQL = f"""
parsed AS (
    SELECT log_file, value,
           regexp_extract(value, '{_P}', 1) AS client,
           regexp_extract(value, '{_P}', 3) AS "user",
           regexp_extract(value, '{_P}', 4) AS request_time,
           regexp_extract(value, '{_P}', 5) AS uri,
           TRY_CAST(NULLIF(regexp_extract(value, '{_P}', 6), '') AS INTEGER) AS status,
           TRY_CAST(regexp_extract(value, '{_P}', 7) AS BIGINT) AS bytes,
           regexp_extract(value, '{_P}', 1) <> '' AS matched
    FROM access_log
)
"""

BYTES_AND_REQUESTS_PER_USER_URI_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT "user", uri, SUM(bytes) AS TotalBytesPerUser, COUNT(*) AS RequestsPerUser
FROM parsed GROUP BY "user", uri
"""

TOP_URIS_BY_BYTES_SQL = f"""
WITH {PARSED_LOG_SQL},
per_uri AS (
    SELECT uri, CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS total_bytes, COUNT(*) AS requests
    FROM parsed WHERE matched GROUP BY uri
)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, uri ASC) AS INTEGER) AS rank,
       uri, total_bytes, requests
FROM per_uri
QUALIFY rank <= 20
"""

HOURLY_TRAFFIC_SQL = f"""
WITH {PARSED_LOG_SQL},
timed AS (
    SELECT *, timezone('UTC', try_strptime(regexp_replace(request_time, '\\s', ' ', 'g'),
                                           '%d/%b/%Y:%H:%M:%S %z')) AS ts
    FROM parsed WHERE matched
)
SELECT date_trunc('hour', ts) AS hour, COUNT(*) AS requests,
       CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS total_bytes, COUNT(DISTINCT client) AS clients
FROM timed WHERE ts IS NOT NULL GROUP BY date_trunc('hour', ts)
"""

STATUS_COUNTS_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT status, COUNT(*) AS lines, SUM(bytes) AS bytes FROM parsed GROUP BY status
"""

REJECTED_LINES_SQL = f"""
WITH {PARSED_LOG_SQL}
SELECT log_file, value, COUNT(*) AS lines FROM parsed WHERE NOT matched GROUP BY log_file, value
"""

VALID_REQUESTS_SQL = f"""
{PARSED_LOG_SQL},
requests AS (
    SELECT *, timezone('UTC', try_strptime(regexp_replace(request_time, '\\s', ' ', 'g'), '%d/%b/%Y:%H:%M:%S %z')) AS ts
    FROM parsed WHERE matched
)
"""

CLIENT_SESSIONS_SQL = f"""
WITH {VALID_REQUESTS_SQL},
marked AS (
    SELECT client, ts, bytes,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
    FROM requests WHERE ts IS NOT NULL
),
numbered AS (
    SELECT *, SUM(new) OVER (PARTITION BY client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT client, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS requests,
       CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS total_bytes
FROM numbered GROUP BY client, session
"""

TYPED_REQUESTS_SQL = f"""
WITH {VALID_REQUESTS_SQL}
SELECT log_file, client, regexp_extract(value, '{_P}', 2) AS identity, "user", ts AS time, uri AS request, status,
       TRY_CAST(regexp_extract(value, '{_P}', 7) AS INTEGER) AS bytes, regexp_extract(value, '{_P}', 8) AS referrer,
       regexp_extract(value, '{_P}', 9) AS agent, CAST(ts AS DATE) AS day
FROM requests WHERE ts IS NOT NULL
"""
