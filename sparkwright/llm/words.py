"""Splitting batches of texts into their distinct words with Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text split at a time, but for a single text longer than that.
SLICE_BYTES = 2_000_000


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of bounded size, nulls as empty texts."""
    texts = pc.fill_null(texts, "")
    upto = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        limit = (upto[begin - 1] if begin else 0) + SLICE_BYTES
        end = max(begin + 1, int(np.searchsorted(upto, limit, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct space-separated words of ``texts``, the index of every word
    in a row, and where each text's words end in that row."""
    split = pc.split_pattern(texts, " ")
    words = split.flatten().dictionary_encode()
    ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), ends


class WordMemory:
    """What a task knows of words, in two generations.

    ``learn`` maps new words to their values. Once the young generation is
    full the old one is forgotten, so frequent words stay and memory is
    bounded."""

    def __init__(self, learn: Callable[[list[str]], dict], words: int = 100_000):
        self.learn, self.words = learn, words
        self.young: dict = {}
        self.old: dict = {}

    def look_up(self, words: list[str]) -> list:
        """The value of each of the distinct ``words``."""
        if len(self.young) > self.words:
            self.young, self.old = {}, self.young
        found = list(map(self.young.get, words))
        missing = [w for w, value in zip(words, found) if value is None]
        if missing:
            again = {w: self.old[w] for w in missing if w in self.old}
            self.young.update(again)
            self.young.update(self.learn([w for w in missing if w not in again]))
            found = list(map(self.young.get, words))
        return found


def each_text(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts of a batch as UTF-8, one at a time, so that a batch of long
    texts is not held twice."""
    return (text.as_py() for text in texts.cast(pa.binary()))
