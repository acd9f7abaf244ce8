"""Column expressions that turn a line of text into tokens.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's ``\s`` matches: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c: str | Column) -> Column:
    """Split on U+0020 only and drop empty tokens.

    Tabs, carriage returns and punctuation stay inside tokens; case is kept.
    """
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def whitespace_tokens(c: str | Column) -> Column:
    """Lower-case, then split at every single whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped, so an
    empty line gives one empty token and a line of only whitespace gives none.
    This is the ``Tokenizer`` rule of ``pyspark.ml``, as a SQL expression.
    """
    stripped = F.rtrim(F.lower(_col(c)), F.lit(WHITESPACE))
    return F.when(
        _col(c).rlike("\\A\\s+\\z"), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, "\\s"))


def whitespace_terms(c: str | Column) -> Column:
    """``whitespace_tokens`` without the empty tokens."""
    return F.filter(whitespace_tokens(c), lambda t: t != "")


def word_char_tokens(c: str | Column) -> Column:
    """Lower-case, split at every character that is not an ASCII letter, digit
    or underscore, and drop empty tokens (``RegexTokenizer`` with ``\\W``).

    Non-ASCII letters separate tokens: ``über`` gives ``ber``. Java looks
    ``\\W`` up in a table, several times faster than a class of letter ranges.
    """
    return F.filter(F.split(F.lower(_col(c)), "\\W"), lambda t: t != "")


def adjacent_pairs(tokens: str | Column) -> Column:
    """Space-joined pairs of consecutive tokens; empty for fewer than two.

    Pass a column reference (not a computed expression): the list is read
    twice, once without its last and once without its first element.
    """
    t = _col(tokens)
    n_pairs = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(
        F.slice(t, 1, n_pairs),
        F.slice(t, 2, n_pairs),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def hashed_bucket(term: str | Column, num_buckets: int) -> Column:
    """Bucket of a term: non-negative remainder of Spark's 32-bit Murmur3 hash
    (seed 42, UTF-8 bytes, each trailing byte mixed as its own block)."""
    return F.pmod(F.hash(_col(term)), F.lit(num_buckets))
