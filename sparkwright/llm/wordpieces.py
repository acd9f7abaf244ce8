"""Token ids of whole texts, looked up word by word.

The vocabulary file's tokenizer never joins characters across a space, so a
text's ids are the ids of its words in a row. Each batch is split and reduced
to its distinct words by Arrow; only words not seen before go to the
tokenizer, and the ids of a batch are then gathered with numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkwright.llm.words import WordMemory, distinct_words, text_slices

#: Words looked up by one call of the tokenizer.
CALL_WORDS = 500
#: A letter, the ASCII marks behind it (not the apostrophe, which can begin a
#: contraction) and the space behind those. Marks are tokens of their own, but
#: for those behind \u0130, whose lower case ends in a combining mark.
MARKS_BEHIND_WORD = r"([^\PL\x{130}])([!-&(-/:-@\[-`{-~]+)( |$)"


class WordTokenizer:
    """Ids of texts by a ``tokenizers`` vocabulary file that splits at white
    space, ignores letter case and marks the last token of every word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        controls = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.control_token = f"(?i){'|'.join(controls)}" if controls else None
        self.memory = WordMemory(self.learn)

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of ``words`` as bytes: plain words many at a time, others one
        by one."""
        known: dict[str, bytes] = {}
        plain = [w for w in words if w.isalpha()]
        groups = [plain[k : k + CALL_WORDS] for k in range(0, len(plain), CALL_WORDS)]
        for group in groups:
            (ids,) = self.encode_texts([" ".join(group)])
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                known.update((w, data[a:b]) for w, a, b in zip(group, [0, *ends], ends))
        rest = [w for w in words if w not in known]
        known.update((w, ids.tobytes()) for w, ids in zip(rest, self.encode_texts(rest)))
        return known

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of ids and end offsets for consecutive slices of ``texts``
        (nulls count as empty)."""
        for part in text_slices(texts):
            plain = pc.replace_substring(pc.ascii_lower(part), "\n", " ")
            apart = pc.replace_substring_regex(plain, MARKS_BEHIND_WORD, r"\1 \2 ")
            if self.control_token:
                # Control tokens hold marks and heed letter case, so texts that
                # spell one out are only split at white space.
                spells_one = pc.match_substring_regex(part, self.control_token)
                if pc.any(spells_one).as_py():
                    apart = pc.if_else(spells_one, pc.replace_substring(part, "\n", " "), apart)
            words, which, text_ends = distinct_words(apart)
            ids = self.memory.look_up(words)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            pool, first = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
            counts = sizes[which]
            ends = np.cumsum(counts)
            # Where each token lies in the pool: at its word's first id, then on by one.
            where = np.repeat(first[which] - ends + counts, counts)
            where += np.arange(len(where))
            yield pool[where], np.concatenate(([0], ends))[text_ends]
