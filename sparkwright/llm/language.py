"""Language identification with a string kernel and few landmarks.

Two texts are alike by the character n-grams (of one to three characters) that
both contain. Long texts are read in windows, and a text is the mean of its
windows' normalised presence vectors, so the whole text counts and no text is
too long. N-grams are hashed into ``SLOTS`` places.

Some training texts serve as landmarks (the Nystroem method): each text is
compared with them alone, and kernel ridge regression, one language against
the rest, weighs those likenesses. A batch is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 8192
WINDOW_CHARS = 4096
#: Texts in one matrix product.
BATCH_TEXTS = 256
#: Documents per language to learn from, about, and how many are landmarks.
TRAINING_TEXTS = 1000
LANDMARKS = 24
RIDGE = 1e-3
#: Answer for texts without letters.
UNDETERMINED = "und"

#: Odd multipliers that hash the characters of an n-gram.
FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
#: Which characters are letters. None lies in the planes beyond the table.
IS_LETTER = np.array([chr(k).isalpha() for k in range(0x40000)])


def presence(text: str | None) -> np.ndarray | None:
    """Mean normalised n-gram presence of a text, or None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = IS_LETTER[np.minimum(codes, len(IS_LETTER) - 1)]
    if not letters.any():
        return None
    codes = np.concatenate(([32], np.where(letters, codes, 32), [32])).astype(np.uint32)
    total, windows = np.zeros(SLOTS, np.float32), 0
    shift = np.uint32(32 - int(SLOTS).bit_length() + 1)
    for at in range(0, len(codes) - 2, WINDOW_CHARS):
        part = codes[at : at + WINDOW_CHARS + 2]
        one = part * FACTORS[0]
        two = (one[:-1] ^ part[1:]) * FACTORS[1]
        three = (two[:-1] ^ part[2:]) * FACTORS[2]
        seen = np.zeros(SLOTS, np.float32)
        for grams in (one, two, three):
            seen[grams >> shift] = 1
        total += seen / np.sqrt(seen.sum())
        windows += 1
    return total / windows


@dataclass(frozen=True)
class LanguageModel:
    """Landmark rows and, for each of ``languages``, a weight per landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text."""
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts) if self.languages else 0, BATCH_TEXTS):
            rows = [presence(t) for t in texts[at : at + BATCH_TEXTS]]
            known = [k for k, row in enumerate(rows) if row is not None]
            if known:
                likeness = np.stack([rows[k] for k in known]) @ self.landmarks.T
                votes = likeness @ self.weights
                for k, best, vote in zip(known, votes.argmax(axis=1), votes.max(axis=1)):
                    found[at + k], scores[at + k] = self.languages[best], min(max(vote, 0.0), 1.0)
        return found, scores


def fit_language(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learn the languages that ``docs`` names.

    About ``TRAINING_TEXTS`` documents per language are used (all, if there are
    fewer), chosen by a hash of their ids, one text per id. Rows with a null id,
    text or language teach nothing."""
    named = docs.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang")
    )
    sizes = named.groupBy(F.col("lang").alias("of")).count()
    draw = F.shiftrightunsigned(F.xxhash64("id"), 1) / F.lit(2.0**63)
    chosen = (
        named.join(F.broadcast(sizes), F.col("lang") == F.col("of"))
        .withColumn("place", draw * F.col("count"))
        .where(F.col("place") < TRAINING_TEXTS)
        .groupBy("id")
        .agg(F.min("lang").alias("lang"), F.min("place").alias("place"))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").where("text is not null")

    kind = docs.schema[id_col].dataType.simpleString()

    def rows_of(batches: Iterator[pa.RecordBatch], landmarks: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [presence(t) for t in batch.column(2).to_pylist()]
            known = [k for k, row in enumerate(rows) if row is not None]
            vectors = [rows[k] if landmarks is None else landmarks @ rows[k] for k in known]
            kept = pa.array(known, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(kept),
                    batch.column(1).take(kept),
                    pa.array([v.astype(np.float32).tobytes() for v in vectors], pa.binary()),
                ],
                names=["id", "lang", "vector"],
            )

    def gathered(rows: DataFrame, landmarks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        found = (
            rows.select("id", "lang", "text")
            .mapInArrow(lambda b: rows_of(b, landmarks), f"id {kind}, lang string, vector binary")
            .groupBy("id", "lang")
            .agg(F.min("vector").alias("vector"))
            .orderBy("id")
            .toPandas()
        )
        width = SLOTS if landmarks is None else len(landmarks)
        vectors = np.frombuffer(b"".join(found["vector"]), np.float32).reshape(len(found), width)
        return found["lang"].to_numpy(), vectors

    _, landmarks = gathered(examples.where(F.col("place") <= LANDMARKS), None)
    langs, likeness = gathered(examples, landmarks)
    languages = sorted(set(langs))
    targets = (langs[:, None] == np.array(languages, object)).astype(float)
    likeness = likeness.astype(float)
    kernel = landmarks.astype(float) @ landmarks.T
    system = likeness.T @ likeness + RIDGE * len(likeness) * kernel + 1e-8 * np.eye(len(kernel))
    weights = np.linalg.solve(system, likeness.T @ targets) if languages else np.empty((0, 0))
    return LanguageModel(languages, landmarks, weights)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for a text column; null texts and texts
    without letters are ``und`` with score 0."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        found, scores = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(text)
