"""Token counts of whole texts under a unigram vocabulary, without the tokens.

A unigram tokenizer cuts each word into the pieces with the best total score.
To count them, an Aho-Corasick automaton lists every piece that ends at each
character of a word, and dynamic programming carries the best score and its
piece count from character to character. Ties go to the piece that begins
first, and a character without a piece of its own costs ten more than the worst
piece and counts one token per UTF-8 byte, as the tokenizer has it. Each
distinct word is counted once per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkwright.llm.words import WordMemory, distinct_words, text_slices

#: Stands for the space before a word in the vocabulary.
SPACE = "▁"
#: What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0


def vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file, without control, unknown and byte pieces,
    and their scores.

    A unigram score is a log probability. The file lists pieces from frequent
    to rare, so Zipf's law gives each one from its rank."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(k)
        for k in range(model.get_piece_size())
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))
    ]
    scale = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - scale for rank, piece in enumerate(pieces, 1)}


class PieceCounter:
    """Counts the pieces of words under the vocabulary ``pieces``."""

    def __init__(self, pieces: dict[str, float]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.memory = WordMemory(lambda words: {w: self.count(SPACE + w) for w in words})

    def count(self, word: str) -> int:
        """Pieces in the best segmentation of ``word``."""
        best, pieces = [0.0], [0]
        found = self.matches.iter(word)
        end, piece = next(found, (-1, None))
        for at, character in enumerate(word):
            score, count, alone = None, 0, False
            while end == at:
                length, value = piece
                total = best[at + 1 - length] + value
                if score is None or total > score:
                    score, count = total, pieces[at + 1 - length] + 1
                alone = alone or length == 1
                end, piece = next(found, (-1, None))
            if not alone and (score is None or best[at] + self.unknown > score):
                score, count = best[at] + self.unknown, pieces[at] + len(character.encode())
            best.append(score)
            pieces.append(count)
        return pieces[-1]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; 0 for null, empty and blank ones."""
        totals = [np.empty(0, np.int64)]
        for part in text_slices(texts):
            spaced = pc.replace_substring_regex(part, r"[\t\n\r\v\f]", " ")
            words, which, ends = distinct_words(spaced)
            counts = self.memory.look_up(words)
            sizes = np.array([c if w else 0 for w, c in zip(words, counts)], np.int64)
            upto = np.concatenate(([0], np.cumsum(sizes[which])))[ends]
            totals.append(np.diff(upto, prepend=0))
        return np.concatenate(totals)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text column under a SentencePiece file's pieces.

    Words are separated by ASCII white space; null, empty and blank texts have
    no tokens."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary(vocabulary_path))
        for texts in batches:
            yield pa.array(counter.count_texts(texts))

    return count(text)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Id and ``tokens`` of every row; repeated rows and null ids are kept."""
    return docs.select(id_col, token_count(F.col(text_col), vocabulary_path).alias("tokens"))
