"""Plan shape: filters and column pruning reach the Parquet scan, built-in
jobs run without Python evaluation nodes, and top-k per group is limited
before its shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkwright.operators import text as text_operators
from sparkwright.operators.text import row_term_counts, word_counts
from sparkwright.plans import ratings, records, text
from sparkwright.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_filter_is_pushed_to_the_scan(spark, sf_dir):
    plan = _plan(ratings.ratings_for_user(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,28)]" in plan


def test_window_bounds_reach_the_scan(spark, sf_dir):
    plan = _plan(records.account_window_export(spark, sf_dir))
    assert "GreaterThan(create_time" in plan and "LessThan(create_time" in plan


def test_word_count_reads_one_column_and_stays_in_the_jvm(spark, sf_dir):
    plan = _plan(word_counts(read_table(spark, sf_dir, "text_lines")))
    assert "ReadSchema: struct<value:string>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_words_limit_before_shuffle(spark, sf_dir):
    plan = _plan(text.top_words_per_file(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_clean_rating_predicates_reach_the_scan(spark, sf_dir):
    plan = _plan(ratings.movie_rating_stats(spark, sf_dir))
    # The plan text cuts long filter lists short; the first range bound shows.
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in plan
    assert "GreaterThanOrEqual(rating,0.5)" in plan


def test_terms_of_a_line_are_built_once(spark, sf_dir):
    lines = read_table(spark, sf_dir, "text_lines")
    counts = row_term_counts(lines, F.split("value", " "), ["file_name", "line_no"])
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(value") == 1


def test_hashed_terms_read_each_line_once(spark, sf_dir):
    plan = text.line_hashed_tf(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(value") == 1


def test_document_frequencies_do_not_sort_lines(spark, sf_dir, monkeypatch):
    plans, store = [], text_operators.stored
    monkeypatch.setattr(
        text_operators, "stored", lambda df, name: plans.append(_plan(df)) or store(df, name)
    )
    text.line_tf_idf(spark, sf_dir)
    assert "array_distinct" in plans[0] and "sort_array" not in plans[0]
