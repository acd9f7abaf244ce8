"""Jobs over operational record tables: ``user_accounts`` (one row per
account), ``cell_versions`` (a full scan of a wide-column table) and
``syslog`` (audit rows written by batch jobs, all columns text).

Where the job's source or sink is a database or a wide-column store, the
DataFrame logic takes and returns tables; ``sources.jdbc`` and
``sources.cells`` hold the connector side.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.time import local_day_bounds
from sparkwright.operators import layout
from sparkwright.session import read_table, run_folder
from sparkwright.sources import cells as cell_model
from sparkwright.sources.files import write_json_lines

# The export window: the local day 2018-11-03 at UTC+8.
WINDOW_DAY = "2018-11-03"
WINDOW_UTC_OFFSET_HOURS = 8
WINDOW_START, WINDOW_END = local_day_bounds(WINDOW_DAY, WINDOW_UTC_OFFSET_HOURS)

# Profile columns taken from the wide-column table: output name -> cell.
PROFILE_CELLS = {
    "username": ("info", "username"),
    "age": ("info", "age"),
    "gender": ("info", "gender"),
    "addr": ("ext", "addr"),
    "email": ("ext", "email"),
    "phone": ("ext", "phone"),
}


# --------------------------------------------------------------------------
# accounts


def created_within(df: DataFrame, column: str, start: datetime, end: datetime) -> DataFrame:
    """Rows with ``start < column < end`` at full precision; null times and
    rows exactly on a bound are left out. The bounds reach the scan."""
    c = F.col(column)
    return df.where((c > F.lit(start)) & (c < F.lit(end)))


def account_window_export(
    spark: SparkSession,
    data_dir: str,
    day: str = WINDOW_DAY,
    utc_offset_hours: float = WINDOW_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Accounts created strictly inside one local day (by default 2018-11-03
    at UTC+8).

    From a database use ``sources.jdbc.read_time_window`` with the same bounds:
    it reads the window over parallel, non-overlapping ranges."""
    start, end = local_day_bounds(day, utc_offset_hours)
    accounts = read_table(spark, data_dir, "user_accounts")
    return created_within(accounts, "create_time", start, end).select(
        "user_id", "user_name", "name"
    )


ACCOUNT_WINDOW_EXPORT_SQL = """
SELECT user_id, user_name, name FROM user_accounts
WHERE create_time > TIMESTAMPTZ '2018-11-02 16:00:00+00' AND create_time < TIMESTAMPTZ '2018-11-03 16:00:00+00'
"""


def accounts_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts unpivoted into ``info`` cells keyed by the decimal user id."""
    accounts = read_table(spark, data_dir, "user_accounts")
    return cell_model.to_cells(
        accounts,
        F.col("user_id").cast("string"),
        "info",
        {
            "user_name": F.col("user_name"),
            "name": F.col("name"),
            # Wall-clock time in UTC, whatever the session time zone.
            "create_time": F.date_format(
                F.convert_timezone(None, F.lit("UTC"), F.col("create_time")), "yyyy-MM-dd HH:mm:ss.SSSSSS"
            ),
        },
    )


ACCOUNTS_TO_CELLS_SQL = """
SELECT * FROM (
  SELECT user_id::VARCHAR AS row_key, 'info' AS family, 'user_name' AS qualifier, user_name AS value FROM user_accounts
  UNION ALL
  SELECT user_id::VARCHAR, 'info', 'name', name FROM user_accounts
  UNION ALL
  SELECT user_id::VARCHAR, 'info', 'create_time', strftime(create_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') FROM user_accounts
) WHERE value IS NOT NULL
"""


def shard_route_profile(spark: SparkSession, data_dir: str, num_shards: int = 4) -> DataFrame:
    """Route accounts to shards (user id > 1 -> last shard, else shard 0),
    write them partitioned by shard and report each shard's size and largest
    user id, empty shards included."""
    accounts = read_table(spark, data_dir, "user_accounts")
    written = layout.write_sharded(
        accounts,
        layout.threshold_shard(F.col("user_id"), num_shards),
        run_folder(spark, "accounts_sharded"),
    )
    return layout.shard_profile(written, "user_id", num_shards)


SHARD_ROUTE_PROFILE_SQL = """
SELECT s.shard::INTEGER AS shard, coalesce(n_rows, 0)::BIGINT AS n_rows, max_user_id
FROM range(4) s(shard) LEFT JOIN (
  SELECT CASE WHEN user_id > 1 THEN 3 ELSE 0 END AS shard, count(*) AS n_rows, max(user_id) AS max_user_id
  FROM user_accounts GROUP BY 1) c USING (shard)
"""


# --------------------------------------------------------------------------
# wide-column cells


def cell_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version and value (text) of every cell."""
    return cell_model.latest_cells(read_table(spark, data_dir, "cell_versions"))


CELL_LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, decode(arg_max(value, version)) AS value
FROM cell_versions GROUP BY ALL
"""


def cell_current_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per row key from the newest chosen cells."""
    return cell_model.cells_to_columns(read_table(spark, data_dir, "cell_versions"), PROFILE_CELLS)


def _duck_cell(name: str, family: str, qualifier: str) -> str:
    return (
        f"decode(arg_max(value, version) FILTER (WHERE family = '{family}' "
        f"AND qualifier = '{qualifier}')) AS {name}"
    )


CELL_CURRENT_PROFILE_SQL = (
    "SELECT row_key, "
    + ", ".join(_duck_cell(n, f, q) for n, (f, q) in PROFILE_CELLS.items())
    + " FROM cell_versions GROUP BY row_key"
)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that each profile has been in, with the versions between
    which it held; the last one is that of ``cell_current_profile``."""
    return cell_model.cell_history(read_table(spark, data_dir, "cell_versions"), PROFILE_CELLS)


def _duck_past_cell(name: str) -> str:
    return f"decode(last_value({name} IGNORE NULLS) OVER (PARTITION BY row_key ORDER BY version)) AS {name}"


_DUCK_CELL_VALUES = ", ".join(
    f"max(value) FILTER (WHERE family = '{f}' AND qualifier = '{q}') AS {n}" for n, (f, q) in PROFILE_CELLS.items()
)
PROFILE_HISTORY_SQL = f"""
WITH v AS (SELECT row_key, version, {_DUCK_CELL_VALUES} FROM cell_versions
           WHERE (family, qualifier) IN ({", ".join(map(str, PROFILE_CELLS.values()))}) GROUP BY row_key, version)
SELECT row_key, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to,
       {", ".join(map(_duck_past_cell, PROFILE_CELLS))}
FROM v
"""


def cell_versioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every cell put into a fresh versioned store and return its
    contents: each (row, column, version) once, older versions kept."""
    return cell_model.load_versioned(
        run_folder(spark, "cell_store"), read_table(spark, data_dir, "cell_versions")
    )


CELL_VERSIONED_LOAD_SQL = """
SELECT row_key, family, qualifier, version, max(value) AS value FROM cell_versions GROUP BY ALL
"""


# --------------------------------------------------------------------------
# audit log


def parse_log_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (UTC, 24-hour clock, ``T`` also accepted as the
    separator) to a timestamp; anything else gives null, never an error."""
    normalised = F.regexp_replace(text, "^(\\d{4}-\\d{2}-\\d{2})T", "$1 ")
    # The offset is spelled out so the session time zone plays no part.
    return F.try_to_timestamp(F.concat(normalised, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def syslog_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows with their text times read as timestamps and epoch seconds."""
    log = read_table(spark, data_dir, "syslog")
    parsed = log.select(
        "action",
        "user_name",
        parse_log_time(F.col("insert_time")).alias("insert_ts"),
        parse_log_time(F.col("update_time")).alias("update_ts"),
    )
    return parsed.withColumn("insert_epoch", F.unix_seconds("insert_ts"))


_DUCK_TIME = (
    "try_strptime(regexp_replace({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})T', '\\1 '), '%Y-%m-%d %H:%M:%S')"
)
SYSLOG_TIME_PARSE_SQL = f"""
SELECT action, user_name, {_DUCK_TIME.format(c='insert_time')} AS insert_ts,
       {_DUCK_TIME.format(c='update_time')} AS update_ts,
       epoch({_DUCK_TIME.format(c='insert_time')})::BIGINT AS insert_epoch
FROM syslog
"""


#: Silence after which a user's next row starts a new session.
SESSION_GAP = timedelta(minutes=30)


def user_sessions(log: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessions of rows with ``user_name``, ``host`` and ``insert_ts``: rows of
    one user, each at most ``gap`` after the one before it. Rows without a user
    or a time are left out; a host of null is not counted.

    A user's rows within one stretch of length ``gap`` always share a session. So
    they are summed up first, and only one row per user and stretch is put in
    order, however many rows a user has."""
    time, length = F.unix_micros("insert_ts"), max(gap // timedelta(microseconds=1), 1)
    stretch = ["user_name", "stretch"]
    by_host = (
        log.where(F.col("user_name").isNotNull() & F.col("insert_ts").isNotNull())
        .groupBy("user_name", (time - F.pmod(time, F.lit(length))).alias("stretch"), "host")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n"))
    )
    stretches = by_host.groupBy(*stretch).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_name").orderBy("stretch")
    silence = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(silence.isNull() | (silence > length), F.col("first"))
    session = stretches.withColumn("begins", begins).select(
        *stretch, F.last("begins", ignorenulls=True).over(in_order).alias("session")
    )
    return by_host.join(session, stretch).groupBy("user_name", "session").agg(
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n").alias("n_rows"),
        F.count_distinct("host").alias("n_hosts"),
    ).select("user_name", F.timestamp_micros("session").alias("session_start"), "session_end", "n_rows", "n_hosts")


def syslog_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user of the audit log was active, and on how many hosts."""
    log = read_table(spark, data_dir, "syslog")
    return user_sessions(log.select("user_name", "host", parse_log_time(F.col("insert_time")).alias("insert_ts")))


SYSLOG_USER_SESSIONS_SQL = f"""
WITH r AS (SELECT user_name, host, {_DUCK_TIME.format(c='insert_time')} AS t FROM syslog),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_name ORDER BY t) > INTERVAL 30 MINUTE, true) AS begins
      FROM r WHERE t IS NOT NULL AND user_name IS NOT NULL),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_name ORDER BY t) AS session FROM b)
SELECT user_name, min(t) AS session_start, max(t) AS session_end, count(*)::BIGINT AS n_rows,
       count(DISTINCT host)::BIGINT AS n_hosts
FROM s GROUP BY user_name, session
"""


def user_counts(log: DataFrame) -> DataFrame:
    """Rows per user name exactly as stored (null is one group)."""
    return log.groupBy("user_name").agg(F.count(F.lit(1)).alias("count"))


def syslog_user_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user name, written as JSON lines to a new folder and read
    back. From a database, read the log with ``sources.jdbc.read_table``."""
    folder = run_folder(spark, "syslog_user_counts")
    write_json_lines(user_counts(read_table(spark, data_dir, "syslog")), folder)
    return spark.read.schema("user_name string, count bigint").json(folder)


SYSLOG_USER_COUNTS_JSON_SQL = "SELECT user_name, count(*)::BIGINT AS count FROM syslog GROUP BY user_name"

SYSLOG_COLUMNS = ["action", "event", "host", "insert_time", "user_name", "update_time"]
SYSLOG_SCHEMA = ", ".join(f"{c} string" for c in SYSLOG_COLUMNS)


def append_log(rows: DataFrame, table_folder: str) -> DataFrame:
    """Append audit rows to the table at ``table_folder``, keeping earlier
    rows and every text value unchanged. Returns the whole table.

    For a database table use ``sources.jdbc.append_table``."""
    rows.select(*SYSLOG_COLUMNS).write.mode("append").parquet(table_folder)
    return rows.sparkSession.read.schema(SYSLOG_SCHEMA).parquet(table_folder)


def syslog_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all audit rows to an empty table and return its contents."""
    return append_log(read_table(spark, data_dir, "syslog"), run_folder(spark, "syslog_table"))


SYSLOG_APPEND_LOAD_SQL = "SELECT action, event, host, insert_time, user_name, update_time FROM syslog"
