"""Token counts of whole texts under a byte-level BPE tokenizer, without encoding most of the words."""

from __future__ import annotations

import json
import os
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import documents, per_text, slices, tokenizer_file

# The pre-token pattern of byte-level BPE vocabularies with a leading blank kept on words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_CACHED = 400_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file, mapped to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_tokenizer(spec: bytes):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_token_strings(spec: bytes) -> list[str]:
    """Vocabulary strings that, encoded alone, come back as exactly one token.

    The vocabulary holds pieces that merging never reaches from raw text, or
    that are no valid text by themselves; encoding every string once settles
    which ones may be counted without merging.
    """
    alphabet = byte_alphabet()
    strings = []
    for piece in json.loads(spec)["model"]["vocab"]:
        if all(c in alphabet for c in piece):
            try:
                strings.append(bytes(alphabet[c] for c in piece).decode())
            except UnicodeDecodeError:
                continue
    encoded = load_tokenizer(spec).encode_batch_fast(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Counts the tokens of texts; whole-token words count one, other words are merged once and remembered."""

    def __init__(self, spec: bytes, whole: list[str]):
        self.tokenizer = load_tokenizer(spec)
        self.whole = dict.fromkeys(whole, 1)
        self.lengths = dict(self.whole)
        self.split = regex.compile(SPLIT_PATTERN).findall
        added = json.loads(spec).get("added_tokens", [])
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added):
            raise ValueError("added tokens must match their plain string only")
        strings = sorted((regex.escape(t["content"]) for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(strings)).split if strings else lambda text: [text]

    def count(self, text: str) -> int:
        parts = self.special(text)
        return len(parts) - 1 + sum(self._ordinary(s) for p in parts if p for s in slices(p))

    def _ordinary(self, text: str) -> int:
        words = self.split(text)
        try:
            return sum(map(self.lengths.__getitem__, words))
        except KeyError:
            if len(self.lengths) > MAX_CACHED:
                self.lengths = dict(self.whole)
            rest = list(set(words).difference(self.lengths))
            if any(unicodedata.category(c) == "Cn" for c in set("".join(rest))):
                # Characters newer than the tokenizer's own tables may split differently there.
                return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            self.lengths.update((w, len(e.ids)) for w, e in zip(rest, encoded, strict=True))
            return sum(map(self.lengths.__getitem__, words))


def count_tokens(df: DataFrame, spec: bytes, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``, the number of tokens of each whole text.

    ``spec`` is the JSON of a byte-level BPE tokenizer.  Counts equal those of
    the tokenizers library without begin or end tokens; an added token's
    string inside a text counts as that token.  A NULL or empty text has 0
    tokens.  All other columns stay; one that is already named ``count_col``
    is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((spec, single_token_strings(spec)))

    def make():
        counter = TokenCounter(*shared.value)
        return lambda text: (counter.count(text),)

    return df.withColumn(count_col, per_text(make, "n long")(F.col(text_col))["n"])


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    spec = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    counted = count_tokens(documents(spark, folder).select("doc_id", "text"), spec)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
