"""Jobs over ``text_lines``: lines of plain-text log files, one row per line
with its file name and 1-based line number.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame. SQL constants beside a job
state the same result for DuckDB over the same tables; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from sparkwright.functions.text import (
    adjacent_pairs,
    whitespace_terms,
    whitespace_tokens,
    word_char_tokens,
)
from sparkwright.operators import text as ops
from sparkwright.operators.layout import stored
from sparkwright.session import read_table
from sparkwright.sources.files import read_text_folder

LINE_KEY = ["file_name", "line_no"]

# Substring searched by the line-filter jobs unless another is given.
DEFAULT_QUERY = "h"
# Vocabulary counted by fixed_vocab_counts unless another is given.
DEFAULT_VOCABULARY = ["d", "a", "f", "c"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


# --------------------------------------------------------------------------
# word counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all lines, most frequent
    first (ties by word), stored as the job's output. Columns ``word``, ``n``."""
    written = stored(ops.word_counts(_lines(spark, data_dir)), "word-counts")
    return written.orderBy(F.col("n").desc(), F.col("word").asc())


def word_count_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Count the words of every text file in ``input_folder`` and write the
    ordered counts as JSON lines to ``output_folder`` (which must not exist).
    Returns the written result read back."""
    counts = ops.word_counts(read_text_folder(spark, input_folder))
    counts.write.mode("errorifexists").json(output_folder)
    return spark.read.schema("word string, n bigint").json(output_folder).orderBy(
        F.col("n").desc(), F.col("word").asc()
    )


WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
ORDER BY n DESC, word
"""


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each file, ranked by count then word."""
    counts = ops.grouped_word_counts(_lines(spark, data_dir), ["file_name"])
    ranked = ops.top_k_per_group(
        counts, ["file_name"], [F.col("n").desc(), F.col("word").asc()], k
    )
    return ranked.select("file_name", F.col("rank").cast("int"), "word", "n")


TOP_WORDS_PER_FILE_SQL = """
WITH c AS (
  SELECT file_name, word, count(*)::BIGINT AS n
  FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY file_name, word)
SELECT file_name, rank::INTEGER AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS rank FROM c)
WHERE rank <= 10
"""


# --------------------------------------------------------------------------
# tokenisers


def line_tokens_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line lower-cased and split at every single whitespace character."""
    return _lines(spark, data_dir).select(
        *LINE_KEY, whitespace_tokens("value").alias("tokens")
    )


# DuckDB form of the whitespace tokenizer: trailing separators are removed
# before splitting, an empty line is one empty token.
_WS = "[ \\t\\n\\x0B\\f\\r]"
DUCK_WHITESPACE_TOKENS = f"""
CASE WHEN lower(value) = '' THEN ['']
     WHEN regexp_replace(lower(value), '{_WS}+\\z', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(value), '{_WS}+\\z', ''), '{_WS}')
END"""
DUCK_WHITESPACE_TERMS = f"list_filter({DUCK_WHITESPACE_TOKENS}, lambda t: t <> '')"
DUCK_WORD_CHAR_TOKENS = (
    "list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]'), lambda t: t <> '')"
)

LINE_TOKENS_WHITESPACE_SQL = f"""
SELECT file_name, line_no, {DUCK_WHITESPACE_TOKENS} AS tokens FROM text_lines
"""


def line_tokens_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line lower-cased and split at every non-ASCII-word character,
    empty tokens dropped."""
    return _lines(spark, data_dir).select(
        *LINE_KEY, word_char_tokens("value").alias("tokens")
    )


LINE_TOKENS_REGEX_SQL = f"""
SELECT file_name, line_no, {DUCK_WORD_CHAR_TOKENS} AS tokens FROM text_lines
"""


def line_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-joined pairs of consecutive non-empty whitespace tokens."""
    terms = _lines(spark, data_dir).select(
        *LINE_KEY, whitespace_terms("value").alias("terms")
    )
    return terms.select(*LINE_KEY, adjacent_pairs("terms").alias("bigrams"))


LINE_BIGRAMS_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN len(t) < 2 THEN []::VARCHAR[]
       ELSE list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) END AS bigrams
FROM (SELECT file_name, line_no, {DUCK_WHITESPACE_TERMS} AS t FROM text_lines)
"""


@pandas_udf(IntegerType())
def token_count(tokens):
    """User-defined scalar function: the number of tokens in a list.

    Arrow-batched, so the Python cost is per batch, not per row."""
    return tokens.map(len).astype("int32")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of whitespace tokens of each line, empty tokens included,
    computed by a user-defined function (also registered for SQL as
    ``token_count``)."""
    spark.udf.register("token_count", token_count)
    return _lines(spark, data_dir).select(
        *LINE_KEY, token_count(whitespace_tokens("value")).alias("n_tokens")
    )


LINE_TOKEN_COUNTS_SQL = f"""
SELECT file_name, line_no, len({DUCK_WHITESPACE_TOKENS})::INTEGER AS n_tokens FROM text_lines
"""


# --------------------------------------------------------------------------
# term weighting and vocabularies


def line_hashed_tf(spark: SparkSession, data_dir: str, num_buckets: int = 1000) -> DataFrame:
    """Per line, its term counts in ``num_buckets`` hashed buckets."""
    return ops.hashed_term_frequencies(
        _lines(spark, data_dir), whitespace_terms("value"), LINE_KEY, num_buckets
    )


def line_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and distinct regex term: tf and tf * ln((N + 1) / (df + 1))."""
    return ops.tf_idf(_lines(spark, data_dir), word_char_tokens("value"), LINE_KEY)


LINE_TF_IDF_SQL = f"""
WITH t AS (SELECT file_name, line_no, unnest({DUCK_WORD_CHAR_TOKENS}) AS term FROM text_lines),
tf AS (SELECT file_name, line_no, term, count(*)::BIGINT AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM text_lines)
SELECT file_name, line_no, term, tf, tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tf_idf
FROM tf JOIN df USING (term), n
"""


def vocab_count_vectorize(
    spark: SparkSession, data_dir: str, vocab_size: int = 3, min_df: int = 2
) -> DataFrame:
    """Learn the ``vocab_size`` most frequent terms found in at least
    ``min_df`` lines and count them in each line.

    The learned vocabulary has at most ``vocab_size`` terms, so it is brought
    to the driver and the counting pass keeps only those terms of each line
    before counting."""
    lines = _lines(spark, data_dir)
    counts = ops.row_term_counts(lines, whitespace_terms("value"), LINE_KEY)
    vocabulary = [
        (r["term_index"], r["term"]) for r in ops.learn_vocabulary(counts, vocab_size, min_df).collect()
    ]
    return ops.count_listed_terms(spark, lines, whitespace_terms("value"), LINE_KEY, vocabulary)


VOCAB_COUNT_VECTORIZE_SQL = f"""
WITH t AS (SELECT file_name, line_no, unnest({DUCK_WHITESPACE_TERMS}) AS term FROM text_lines),
c AS (SELECT file_name, line_no, term, count(*)::BIGINT AS count FROM t GROUP BY ALL),
v AS (SELECT term, (row_number() OVER (ORDER BY sum(count) DESC, term) - 1)::INTEGER AS term_index
      FROM c GROUP BY term HAVING count(*) >= 2 ORDER BY sum(count) DESC, term LIMIT 3)
SELECT file_name, line_no, term_index, term, count FROM c JOIN v USING (term)
"""


def fixed_vocab_counts(
    spark: SparkSession, data_dir: str, vocabulary: list[str] | None = None
) -> DataFrame:
    """Count, per line, the occurrences of a given vocabulary; other terms are
    ignored and lines without any of them give no rows."""
    listed = list(enumerate(vocabulary or DEFAULT_VOCABULARY))
    counted = ops.count_listed_terms(
        spark, _lines(spark, data_dir), whitespace_terms("value"), LINE_KEY, listed
    )
    return counted.drop("term")


FIXED_VOCAB_COUNTS_SQL = f"""
WITH t AS (SELECT file_name, line_no, unnest({DUCK_WHITESPACE_TERMS}) AS term FROM text_lines),
v AS (SELECT * FROM (VALUES (0, 'd'), (1, 'a'), (2, 'f'), (3, 'c')) v(term_index, term))
SELECT file_name, line_no, term_index::INTEGER AS term_index, count(*)::BIGINT AS count
FROM t JOIN v USING (term) GROUP BY ALL
"""


# --------------------------------------------------------------------------
# substring search


def lines_containing_term(
    spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY
) -> DataFrame:
    """Lines whose value contains ``q`` (byte-exact, case-sensitive)."""
    return _lines(spark, data_dir).where(F.col("value").contains(q)).select(
        *LINE_KEY, "value"
    )


LINES_CONTAINING_TERM_SQL = """
SELECT file_name, line_no, value FROM text_lines WHERE contains(value, 'h')
"""


def lines_match_audit(
    spark: SparkSession, data_dir: str, q: str = DEFAULT_QUERY
) -> DataFrame:
    """Copy the lines to a table and, in the same scan, count the lines that
    contain ``q`` and gather the distinct matching values with their counts."""
    from sparkwright.operators.observe import copy_with_match_audit
    from sparkwright.session import run_folder

    audit = copy_with_match_audit(
        _lines(spark, data_dir), "value", q, run_folder(spark, "lines_match_audit")
    )
    return audit.matches


LINES_MATCH_AUDIT_SQL = """
SELECT value, count(*)::BIGINT AS n FROM text_lines WHERE contains(value, 'h') GROUP BY value
"""
