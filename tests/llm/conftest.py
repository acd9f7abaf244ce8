"""Fixtures of the training-data tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents with nulls, an empty and a long text, a repeated row
    and columns whose names operators use themselves."""
    rows = [
        (1, "the cat sat on the mat and the dog sat on the rug", "en", "a", 1, "x"),
        (1, "the cat sat on the mat and the dog sat on the rug", "en", "a", 1, "x"),
        (2, None, "en", "a", None, None),
        (3, "", None, None, 2, "y"),
        (4, " \n\t ", "fr", "b", 3, "z"),
        (None, "la maison est sur la colline et le chat est dans la maison", "fr", "b", 4, "w"),
        (5, "word " * 30_000, "en", None, 5, "v"),
        (6, "Ω≈ç√ 漢字 \U0001f600 á", "und", "c", 6, "u"),
    ]
    kinds = "doc_id long, text string, lang string, source string, size long, fingerprint string"
    return spark.createDataFrame(rows, kinds)


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.where("false")
