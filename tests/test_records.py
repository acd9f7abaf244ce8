"""Account, wide-column cell and audit-log jobs against DuckDB."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import records
from sparkwright.sources import cells as cell_model
from sparkwright.sources.jdbc import range_predicates
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (records.account_window_export, records.ACCOUNT_WINDOW_EXPORT_SQL),
    (records.accounts_to_cells, records.ACCOUNTS_TO_CELLS_SQL),
    (records.shard_route_profile, records.SHARD_ROUTE_PROFILE_SQL),
    (records.cell_latest_cells, records.CELL_LATEST_CELLS_SQL),
    (records.cell_current_profile, records.CELL_CURRENT_PROFILE_SQL),
    (records.cell_versioned_load, records.CELL_VERSIONED_LOAD_SQL),
    (records.profile_history, records.PROFILE_HISTORY_SQL),
    (records.syslog_user_sessions, records.SYSLOG_USER_SESSIONS_SQL),
    (records.syslog_time_parse, records.SYSLOG_TIME_PARSE_SQL),
    (records.syslog_user_counts_json, records.SYSLOG_USER_COUNTS_JSON_SQL),
    (records.syslog_append_load, records.SYSLOG_APPEND_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", None))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_jobs_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(job(spark, d), d, sql)


def test_window_bounds_are_exclusive(spark):
    # Made-up accounts for the test, on and around both bounds.
    rows = [
        (1, "a", "A", datetime(2018, 11, 2, 16, 0, 0)),
        (2, "b", "B", datetime(2018, 11, 2, 16, 0, 0, 1)),
        (3, "c", None, datetime(2018, 11, 3, 15, 59, 59, 999999)),
        (4, "d", "D", datetime(2018, 11, 3, 16, 0, 0)),
        (5, None, "E", None),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, user_name string, name string, create_time timestamp")
    out = records.created_within(df, "create_time", records.WINDOW_START, records.WINDOW_END)
    assert sorted(r[0] for r in out.collect()) == [2, 3]


def test_range_predicates_cover_window_without_overlap():
    preds = range_predicates("t", datetime(2018, 11, 2, 16), datetime(2018, 11, 3, 16), 2)
    assert preds == [
        "t > TIMESTAMP '2018-11-02 16:00:00.000000' AND t < TIMESTAMP '2018-11-03 04:00:00.000000'",
        "t >= TIMESTAMP '2018-11-03 04:00:00.000000' AND t < TIMESTAMP '2018-11-03 16:00:00.000000'",
    ]


def test_versioned_store_is_idempotent(spark, sf_dir, scratch):
    puts = spark.read.parquet(f"{sf_dir}/cell_versions.parquet")
    a, b = puts.randomSplit([0.5, 0.5], seed=5)
    folder = os.path.join(scratch, "store")
    cell_model.load_versioned(folder, b)
    cell_model.load_versioned(folder, a)
    final = cell_model.load_versioned(folder, a)
    once = cell_model.load_versioned(os.path.join(scratch, "once"), puts)
    assert final.exceptAll(once).count() == 0 and once.exceptAll(final).count() == 0
    newest = cell_model.latest_cells(final)
    direct = cell_model.latest_cells(puts)
    assert newest.exceptAll(direct).count() == 0


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"ok\xff"),), (bytearray(b""),)], "value binary")
    got = [r[0] for r in df.select(cell_model.utf8_text(F.col("value"))).collect()]
    assert got == ["ok�", ""]


def test_syslog_append_keeps_earlier_rows(spark, sf_dir, scratch):
    log = spark.read.parquet(f"{sf_dir}/syslog.parquet")
    folder = os.path.join(scratch, "log")
    records.append_log(log, folder)
    both = records.append_log(log, folder)
    assert both.count() == 2 * log.count()


def test_log_time_parsing_never_fails(spark):
    rows = [("2024-02-03 04:05:06",), ("2024-02-03T04:05:06",), ("",), ("n/a",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(F.unix_seconds(records.parse_log_time(F.col("t")))).collect()]
    assert got == [1706933106, 1706933106, None, None, None]


def test_local_day_bounds_and_conversions(spark):
    from sparkwright.functions.time import local_day_bounds, local_to_utc, utc_to_local

    start, end = local_day_bounds("2018-11-03", 8)
    assert (start.isoformat(), end.isoformat()) == ("2018-11-02T16:00:00+00:00", "2018-11-03T16:00:00+00:00")
    df = spark.createDataFrame([("2018-11-03 00:00:00",)], "t string").select(F.to_timestamp("t").alias("t"))
    row = df.select(
        F.date_format(local_to_utc(F.col("t"), "+08:00"), "yyyy-MM-dd HH:mm:ss").alias("u"),
        F.date_format(utc_to_local(F.col("t"), "+08:00"), "yyyy-MM-dd HH:mm:ss").alias("l"),
    ).first()
    assert (row["u"], row["l"]) == ("2018-11-02 16:00:00", "2018-11-03 08:00:00")


def test_last_period_is_the_current_profile(spark, sf_dir):
    columns = ["row_key", *records.PROFILE_CELLS]
    last = records.profile_history(spark, sf_dir).where("valid_to IS NULL").select(*columns)
    assert sorted(last.collect(), key=str) == sorted(records.cell_current_profile(spark, sf_dir).collect(), key=str)


def test_history_across_slices(spark):
    # Made-up cells: hours apart and together, a repeated value, an empty one and one of another family.
    hour = cell_model.SLICE
    rows = [
        ("r", "f", "a", 5, b"1"),
        ("r", "f", "a", 5, b"1"),
        ("r", "f", "b", 7, b"x"),
        ("r", "f", "a", 3 * hour, b"1"),
        ("r", "f", "b", 3 * hour + 1, b""),
        ("r", "g", "a", 2 * hour, b"other"),
        ("s", "g", "a", 1, b"other"),
    ]
    cells = spark.createDataFrame([(*r[:4], bytearray(r[4])) for r in rows], cell_model.CELL_SCHEMA)
    columns = {"a": ("f", "a"), "b": ("f", "b")}
    assert sorted(map(tuple, cell_model.cell_history(cells, columns).collect())) == [
        ("r", 5, 7, "1", None),
        ("r", 7, 3 * hour, "1", "x"),
        ("r", 3 * hour, 3 * hour + 1, "1", "x"),
        ("r", 3 * hour + 1, None, "1", ""),
    ]
    assert cell_model.cell_history(cells.where("false"), columns).count() == 0


def test_sessions_end_after_the_gap(spark):
    start = datetime(2024, 2, 1, 23, 50)
    after = lambda seconds: start + timedelta(seconds=seconds)
    # Made-up rows: 60 s is still the same session, a microsecond more is not.
    rows = [("u", "h", after(s)) for s in (0, 60, 60, 120)] + [("u", None, after(120))]
    rows += [("u", "i", after(180.000001)), ("", "h", after(0)), (None, "h", after(0)), ("u", "h", None)]
    log = spark.createDataFrame(rows, "user_name string, host string, insert_ts timestamp")
    found = records.user_sessions(log, timedelta(seconds=60))
    assert sorted(map(tuple, found.collect())) == [
        ("", after(0), after(0), 1, 1),
        ("u", after(0), after(120), 5, 1),
        ("u", after(180.000001), after(180.000001), 1, 1),
    ]
