"""Byte-level BPE encoding and decoding by replaying the merges over the words of many texts at once."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import blocks, documents, per_batch, tokenizer_file
from subscriber_lake.llm.token_counts import SPLIT_PATTERN

MAX_CACHED = 500_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their rank from a rank file (a base64 token and its rank on each line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class MergeReplay:
    """Encodes sets of words by applying each merge, in rank order, everywhere it occurs.

    An inverted index keeps, for every merge that can apply now, the places
    of its left part.  The lowest rank is taken out, its places are merged
    from left to right, and only the pairs with the two neighbours of each
    merged place enter the index.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.merges = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word, as the greedy lowest-rank merge of that word alone gives them."""
        end, merges, byte_ids = -1, self.merges.get, self.bytes
        ids, spans = [end], []
        for word in words:
            start = len(ids)
            if word in self.ranks:
                ids.append(self.ranks[word])
            else:
                ids.extend([byte_ids[b] for b in word])
            spans.append((start, len(ids)))
            ids.append(end)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        places = defaultdict(list)
        for at, pair in enumerate(zip(ids, ids[1:], strict=False)):
            if (rank := merges(pair)) is not None:
                places[rank].append(at)
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            todo = sorted(places.pop(rank, ()))
            for n, at in enumerate(todo):
                right = after[at]
                if ids[at] is None or merges((ids[at], ids[right])) != rank:
                    continue  # a merge nearby has used one of the two parts
                ids[at], ids[right] = rank, None
                after[at] = following = after[right]
                before[following] = at
                lower = False
                for left, pair in ((before[at], (ids[before[at]], rank)), (at, (rank, ids[following]))):
                    if (new := merges(pair)) is not None:
                        if new not in places:
                            heapq.heappush(waiting, new)
                        places[new].append(left)
                        lower |= new < rank
                if lower and n + 1 < len(todo):  # that merge comes first; the rest of this one waits
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places[rank].extend(todo[n + 1:])
                    break
        return [[i for i in ids[a:b] if i is not None] for a, b in spans]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class ByteBpe:
    """Encodes whole texts; each distinct word is merged once and its ids are remembered."""

    def __init__(self, rank_file: bytes):
        self.replay = MergeReplay(parse_ranks(rank_file))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; each block of texts shares one replay."""
        out: list[list[bytes]] = [[] for _ in texts]
        for block in blocks(texts):
            self._encode_block(block, out)
        return [b"".join(parts) for parts in out]

    def _encode_block(self, block: list[tuple[int, str]], out: list[list[bytes]]) -> None:
        words = [(n, self.split(piece)) for n, piece in block]
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        new = list(set(chain.from_iterable(w for _, w in words)).difference(self.known))
        encoded = self.replay.encode([w.encode() for w in new])
        self.known.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(new, encoded, strict=True))
        for n, found in words:
            out[n].append(b"".join(map(self.known.__getitem__, found)))

    def decode(self, ids: bytes) -> bytes:
        return self.replay.decode(np.frombuffer(ids, "<u4").tolist())


def encode_texts(df: DataFrame, rank_file: bytes, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text, as an array of integers.

    ``rank_file`` is the contents of a byte-level BPE rank file.  Special
    tokens' strings are ordinary text.  A NULL or empty text gets an empty
    array.  Other columns stay; one already named ``token_ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    def make():
        bpe = ByteBpe(shared.value)
        return lambda texts: [(np.frombuffer(ids, "<u4").astype("int32"),) for ids in bpe.encode_all(texts)]

    return df.withColumn("token_ids", per_batch(make, "ids array<int>")(F.col(text_col))["ids"])


def decode_ids(df: DataFrame, rank_file: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of each row stand for; NULL ids give NULL."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        replay = MergeReplay(parse_ranks(shared.value))
        for ids in batches:
            yield pd.Series([None if i is None else replay.decode(i.tolist()) for i in ids], dtype=object)

    return df.withColumn("decoded", decode(F.col(ids_col)))


def document_encodings(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them.

    Encoding and decoding run in one pass over the texts, so the ids (about
    as large as the texts) never leave the task.
    """
    shared = spark.sparkContext.broadcast(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))

    def make():
        bpe = ByteBpe(shared.value)

        def digests(texts: list[str]) -> list[tuple]:
            return [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                    for ids in bpe.encode_all(texts)]

        return digests

    encoded = per_batch(make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return documents(spark, folder).select("doc_id", encoded(F.col("text")).alias("e")).select("doc_id", "e.*")
