"""Shared pieces of the text operators: per-task state in vectorised functions, and bounded slices of long texts."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def per_batch(make: Callable[[], Callable[[list[str]], list[tuple]]], fields: str) -> Callable[[Column], Column]:
    """A column function that turns each text into a struct of ``fields``.

    ``make`` runs once per task and returns the function applied to each
    batch of texts, so models and caches are built once.  A NULL text counts
    as empty.
    """
    names = [f.split()[0] for f in fields.split(",")]

    @F.pandas_udf(fields)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = make()
        for texts in batches:
            yield pd.DataFrame(work([t or "" for t in texts]), columns=names)

    return apply


def per_text(make: Callable[[], Callable[[str], tuple]], fields: str) -> Callable[[Column], Column]:
    """Like ``per_batch`` for a function that takes one text at a time."""

    def make_batch():
        work = make()
        return lambda texts: [work(t) for t in texts]

    return per_batch(make_batch, fields)


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a long text into slices of about ``size`` characters, each starting at a single space between words.

    No word, number, punctuation run or white-space run of the usual token
    split patterns crosses such a place, so tokens of the slices are the
    tokens of the text.
    """
    start = 0
    while len(text) - start > size:
        cut = _WORD_START.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def blocks(texts: list[str], size: int = SLICE_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Group the slices of ``texts``, each with its text's position, into blocks of about ``size`` characters."""
    block, chars = [], 0
    for n, text in enumerate(texts):
        for piece in slices(text, size):
            block.append((n, piece))
            chars += len(piece)
            if chars >= size:
                yield block
                block, chars = [], 0
    if block:
        yield block


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
