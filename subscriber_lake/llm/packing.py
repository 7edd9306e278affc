"""Packing of tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import json
import zlib
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import blocks, documents, per_batch, tokenizer_file
from subscriber_lake.llm.token_counts import load_tokenizer

MAX_CACHED = 1_000_000
GROUP_PIECES = 4096


def is_small(text: str) -> bool:
    """Whether lower-casing changes nothing; letters newer than Python's tables are not printable and do not pass."""
    return text.isprintable() and text == text.lower()


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space and case, so each different word is encoded once."""

    def __init__(self, spec: bytes):
        self.tokenizer = load_tokenizer(spec)
        # Normalising costs as much as merging, and most words are in normal form already.
        self.plain = load_tokenizer(json.dumps(json.loads(spec) | {"normalizer": None}).encode())
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        groups: tuple[list[str], ...] = [], [], []  # kinds that differ in what is left to normalise
        for word in words:
            text = word.decode()
            groups[0 if word.isascii() else 1 if is_small(text) else 2].append(text)
        for group in groups:
            for i in range(0, len(group), 100):
                self._learn_together(group[i:i + 100])

    def _learn_together(self, words: list[str]) -> None:
        """Encode the words as one text; each id's place in that text tells which word it belongs to."""
        text = " ".join(words)
        # Special tokens are found before lower-casing, and characters are composed before it.
        normal = "<|" not in text and (text.isascii() or is_small(text) and is_normalized("NFC", text))
        encoded = (self.plain.encode(text.lower(), add_special_tokens=False) if normal else
                   self.tokenizer.encode(text, add_special_tokens=False))
        places = np.fromiter((at for at, _ in encoded.offsets), np.int64, len(encoded.offsets))
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = (4 * np.searchsorted(places, ends)).tolist()
        ids = np.array(encoded.ids, "<u4").tobytes()
        self.known.update((w.encode(), ids[a:b]) for w, a, b in zip(words, [0, *cuts], cuts, strict=False))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in texts]
        for block in blocks(texts):
            if len(self.known) > MAX_CACHED:
                self.known.clear()
            split = [(n, piece.encode().split()) for n, piece in block]  # bytes split at ASCII white space only
            self._learn(set(chain.from_iterable(words for _, words in split)).difference(self.known))
            for n, words in split:
                out[n].append(b"".join(map(self.known.__getitem__, words)))
        return [b"".join(parts) for parts in out]


@cache
def worker_encoder(spec: bytes) -> WordEncoder:
    """The encoder of this Python worker: words learned in one task are known in the next."""
    return WordEncoder(spec)


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item; ``lengths`` must be in falling order and at most ``capacity``.

    A tournament tree over the bins keeps in every node the largest room
    below it, so the first bin with enough room is found by one descent.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for need in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def cut_documents(df: DataFrame, spec: bytes, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, with the checksum of its ids."""
    shared = df.sparkSession.sparkContext.broadcast(spec)
    end = np.array([end_id], "<u4").tobytes()

    def make():
        encoder = worker_encoder(shared.value)

        def cut(texts: list[str]) -> list[tuple]:
            rows = []
            for ids in encoder.encode_all(texts):
                ids += end
                rows.append((len(ids) // 4, [zlib.crc32(ids[i:i + 4 * capacity])
                                             for i in range(0, len(ids), 4 * capacity)]))
            return rows

        return cut

    cut = per_batch(make, "doc_tokens long, crcs array<long>")(F.col(text_col))
    pieces = df.select(F.col(id_col), cut.alias("c")).select(id_col, "c.doc_tokens", F.posexplode("c.crcs"))
    start = F.col("pos").cast("long") * capacity
    return pieces.select(id_col, start.alias("start"),
                         F.least(F.lit(capacity).cast("long"), F.col("doc_tokens") - start).alias("length"),
                         F.col("col").alias("ids_crc32"), "doc_tokens")


def pack_documents(df: DataFrame, spec: bytes, end_id: int = 1, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Lay all documents into sequences of at most ``capacity`` token ids.

    Each document is its ids under the tokenizer ``spec`` and then ``end_id``,
    cut into pieces of ``capacity`` and a rest.  The pieces are dealt at random
    (by a hash of document, place and checksum) into groups of about
    ``GROUP_PIECES``; each group is packed alone, longest piece first into
    the first sequence with room.  Only lengths and checksums are shuffled.

    Returns one row per piece: the document's id, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence.  A NULL or empty text
    is ``end_id`` alone; repeated rows and NULL ids are packed like any other;
    an empty table gives no rows; other columns are dropped.
    """
    groups = max(1, -(-df.count() // GROUP_PIECES))
    pieces = cut_documents(df, spec, end_id, capacity, id_col, text_col)
    key = F.pmod(F.xxhash64(id_col, "start", "ids_crc32"), F.lit(groups)).alias("group")
    fields = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)

    def pack(group: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("ids_crc32", "ascending"), ("start", "ascending"), (id_col, "ascending")]
        group = group.sort_by(order)
        bins, offsets = first_fit_decreasing(group["length"].to_pylist(), capacity)
        first = group["group"][0].as_py() << 32
        group = group.drop_columns("group").append_column("sequence_id", pa.array([first + b for b in bins], "int64"))
        return group.append_column("offset", pa.array(offsets, "int64"))

    return pieces.select("*", key).groupBy("group").applyInArrow(pack, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
