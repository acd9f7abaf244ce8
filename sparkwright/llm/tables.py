"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def id_fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds
