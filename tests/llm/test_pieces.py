"""Token ids, token counts and packing against the tokenizers themselves."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sparkwright.llm import packing, token_counts, wordpieces

SAMPLES = [
    "word<|endoftext|>, <|endoftext|> the end. <|EndOfText|> <|startoftext|>.",
    "\u0130, K\u0130: end. \u0130<",
    "The cat's hat, isn't it?! (Yes...) 3.14 + 2 = 5.14",
    "don't 'tis we'll I'D   tabs\tand\r\nlines\x0b\x0c  end ",
    "ÀÉÎ õü Straße ǅ Ω≈ç√ 漢字かな \U0001f600\U0001f600 á é K",
    "word,word;word ...dots... mid-dle under_score a.b.c &amp; <tag> ``x''",
    "İstanbul   nbsp   em \x1c sep \x85 nel",
    "",
    " ",
]


def random_texts(count: int, seed: int = 7) -> list[str]:
    """Made-up texts of letters, digits, marks and rare characters."""
    draw = random.Random(seed)
    alphabet = "aabcdeeghinorstu   ,.'!?-\n0123éßΩ漢́\U0001f600THE"
    return ["".join(draw.choices(alphabet, k=draw.randint(0, 80))) for _ in range(count)]


def test_word_ids_equal_the_tokenizer(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = SAMPLES + random_texts(400)
    plain, ours = Tokenizer.from_file(path), wordpieces.WordTokenizer(path)
    found = []
    for ids, ends in ours.encode(pa.array(texts)):
        found += [part.tolist() for part in np.split(ids, ends[:-1])]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_piece_counts_equal_a_unigram_tokenizer(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    pieces = token_counts.vocabulary(path)
    table = [("<unk>", 0.0)] + [(f"<0x{k:02X}>", -1e6) for k in range(256)] + list(pieces.items())
    counter = token_counts.PieceCounter(pieces)
    counter.unknown = -1e6 - token_counts.UNKNOWN_PENALTY
    whole = Tokenizer(models.Unigram(table, unk_id=0, byte_fallback=True))
    whole.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    texts = [" ".join(t.split(" ")).strip() for t in random_texts(300)]
    words = sorted({w for t in texts for w in t.split()})
    counts = [len(whole.encode(w, add_special_tokens=False).ids) for w in words]
    assert [counter.count(token_counts.SPACE + w) for w in words] == counts


def test_token_counts_of_odd_documents(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = token_counts.count_tokens(odd_documents, path).collect()
    counts = {r.doc_id: r.tokens for r in rows}
    assert len(rows) == 8
    assert (counts[2], counts[3], counts[4]) == (0, 0, 0)
    assert counts[5] == 30_000
    assert token_counts.count_tokens(no_documents, path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_histogram_packing_is_whole_and_tight(seed):
    draw = np.random.default_rng(seed)
    capacity = 64
    lengths = draw.integers(1, capacity + 1, 3000) if seed else np.array([40, 40, 40, 24, 1])
    counts = np.bincount(lengths, minlength=capacity + 1)
    slots, sequences = packing.pack_histogram(counts)
    used = np.zeros((sequences, capacity), int)
    for k, (length, first, sequence, offset) in enumerate(slots.tolist()):
        follows = k + 1 < len(slots) and slots[k + 1][0] == length
        upto = slots[k + 1][1] if follows else counts[length]
        for n in range(upto - first):
            used[sequence + n, offset : offset + length] += 1
    assert used.sum() == lengths.sum() and used.max() == 1
    assert (np.diff(used, axis=1) <= 0).all()
    assert sequences <= lengths.sum() / capacity * 1.2 + 2


def test_packed_documents_rebuild_their_ids(odd_documents, no_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = packing.pack_documents(odd_documents, path, capacity=64).collect()
    plain = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for row in rows:
        ids = [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        piece = np.array(ids[row.start : row.start + row.length], "<u4")
        assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    assert len(filled) <= sum(r.length for r in rows) / 64 + 2
    assert packing.pack_documents(no_documents, path).count() == 0
