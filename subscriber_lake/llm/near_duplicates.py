"""Near-duplicate documents: 64-bit SimHash fingerprints linked through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.components import connected_components
from subscriber_lake.llm.text_batches import documents, per_text
from subscriber_lake.session import new_run_dir, shared_dir

MAX_BITS = 4  # The key scheme below finds all pairs up to this distance.
WIDTHS = (13, 13, 13, 13, 12)
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the binary Golay code of length 23
RUN_LIMIT = 20_000


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased, words are divided at ASCII white space, and a bit is
    set when more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) > shingle:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-1].tolist()]
        parts = [joined[a:b - 1] for a, b in zip(starts, ends[shingle - 1:].tolist(), strict=False)]
    else:
        parts = [joined]
    total = np.zeros(64, np.int64)
    for i in range(0, len(parts), 1 << 16):
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts[i:i + (1 << 16)]), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(parts), bitorder="little").view("<i8")[0])


class GolayKeys:
    """Search keys that two fingerprints share whenever they differ in at most four bits.

    The 64 bits fall into five blocks.  Four differing bits leave one block
    untouched, and of the other four blocks, taken as two pairs, one pair
    holds at most two of them.  A key is an untouched block together with the
    index of a Golay codeword near 23 bits of a pair.  Each 23-bit value lies
    within three bits of exactly one codeword, so two values that differ in
    at most two bits meet in the codeword of a value between them: the
    decodings of a value and its 23 neighbours (one or six codewords) are its
    indices.  That makes about 53 keys of 25 bits for a fingerprint.
    """

    def __init__(self):
        residue = np.zeros(23, np.int64)
        for i in range(23):
            value = 1 << i
            for bit in range(i, 10, -1):
                if value >> bit & 1:
                    value ^= GENERATOR << (bit - 11)
            residue[i] = value
        every = np.arange(1 << 12)
        self.low, self.high = (
            np.bitwise_xor.reduce([np.where(every >> i & 1, r, 0) for i, r in enumerate(part)])
            for part in (residue[:12], residue[12:]))
        self.error = np.zeros(1 << 11, np.int64)
        for weight in (1, 2, 3):
            for places in combinations(range(23), weight):
                self.error[np.bitwise_xor.reduce(residue[list(places)])] = sum(1 << i for i in places)
        self.near = np.array([0, *(1 << i for i in range(23))])

    def codewords(self, values: np.ndarray) -> np.ndarray:
        """Index (12 bits) of the nearest codeword of each 23-bit value."""
        return (values ^ self.error[self.low[values & 4095] ^ self.high[values >> 12]]) >> 11

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All keys, and for each the position of its fingerprint."""
        rest, blocks = fingerprints.view(np.uint64), []
        for width in WIDTHS:
            blocks.append((rest & np.uint64((1 << width) - 1)).astype(np.int64))
            rest = rest >> np.uint64(width)
        keys, owners = [], []
        for table in range(10):
            untouched = table // 2
            others = [b for i, b in enumerate(blocks) if i != untouched]
            left, right = others[2 * (table % 2):][:2]
            pair = (left << 13 | right) & ((1 << 23) - 1)
            found = np.sort(self.codewords(pair[:, None] ^ self.near), axis=1)
            first = np.ones(found.shape, bool)
            first[:, 1:] = found[:, 1:] != found[:, :-1]
            owner, column = np.nonzero(first)
            keys.append((table << 13 | blocks[untouched][owner]) << 12 | found[owner, column])
            owners.append(owner)
        return np.concatenate(keys), np.concatenate(owners)


def differing_bits(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((values ^ other).view(np.uint64))  # of signed numbers it would count the absolute value


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all members of each group of near values, one less than the group has members."""
    a, b, left = [], [], values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = differing_bits(left, value) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                a.append(np.full(len(found), value))
                b.append(found)
                reached.extend(found)
    return a, b


class RunLinker:
    """Links near fingerprints within the runs of equal keys of a sorted stream.

    A run of more than ``limit`` members is linked block by block, and its
    members are handed on with their block's number, so that other tasks
    compare the blocks with each other.
    """

    def __init__(self, max_bits: int, limit: int):
        self.max_bits, self.limit, self.block = max_bits, limit, 0
        self.key, self.value = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            self.key = np.concatenate([self.key, batch["key"].to_numpy()])
            self.value = np.concatenate([self.value, batch["fp"].to_numpy()])
            yield from self._finish(int(np.searchsorted(self.key, self.key[-1])) if len(self.key) else 0)
            while len(self.key) > self.limit:
                yield from self._open_block(self.limit)
        yield from self._finish(len(self.key))

    def _take(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        key, value = self.key[:n], self.value[:n]
        self.key, self.value = self.key[n:], self.value[n:]
        return key, value

    def _open_block(self, n: int) -> Iterator[pa.RecordBatch]:
        key, value = self._take(n)
        a, b = spanning_links(value, self.max_bits)
        yield self._batch(a, b)
        yield pa.RecordBatch.from_pydict({"a": value, "b": value, "key": key, "block": np.full(n, self.block)})
        self.block += 1

    def _finish(self, n: int) -> Iterator[pa.RecordBatch]:
        if n and self.block:  # the last block of a long run
            yield from self._open_block(rest := int(np.searchsorted(self.key[:n], self.key[0], "right")))
            self.block, n = 0, n - rest
        key, value = self._take(n)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if n else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, n])
        short = np.repeat(sizes <= 8, sizes)
        a, b = [], []
        for step in range(1, min(8, n)):
            near = short[step:] & (key[step:] == key[:-step])
            near &= differing_bits(value[step:], value[:-step]) <= self.max_bits
            a.append(value[:-step][near])
            b.append(value[step:][near])
        for start, size in zip(starts[sizes > 8], sizes[sizes > 8], strict=True):
            for links, found in zip((a, b), spanning_links(value[start:start + size], self.max_bits), strict=True):
                links.extend(found)
        yield self._batch(a, b)

    @staticmethod
    def _batch(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))
        none = pa.nulls(len(a), "int64")
        return pa.RecordBatch.from_pydict({"a": a, "b": b, "key": none, "block": none})


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, run_limit: int = RUN_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of column ``fp`` within ``max_bits`` of each other.

    Fingerprints meet under equal keys, sorted within their partitions; only
    links that a group of near values needs to hang together are returned,
    never all its pairs.  Keys with more than ``run_limit`` members are
    divided into blocks and each pair of blocks is compared in its own group.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            values = batch["fp"].to_numpy()
            keys, owners = golay.keys(values)
            yield pa.RecordBatch.from_pydict({"key": keys, "fp": values[owners]})

    def link(limit: int):
        return lambda batches: RunLinker(max_bits, limit).rows(batches)

    shared_dir(fingerprints.sparkSession)
    fields = "a long, b long, key long, block long"
    keys = fingerprints.select("fp").mapInArrow(keyed, "key long, fp long")
    found = keys.repartition("key").sortWithinPartitions("key", "fp").mapInArrow(link(run_limit), fields).checkpoint()
    open_runs = found.where("key IS NOT NULL")
    blocks = open_runs.groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other")
    pairs = open_runs.join(blocks, "key").select("key", "block", F.col("a").alias("fp"), other).where("block <> other")
    pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key")
    between = (pairs.select(pair, "fp").repartition("key").sortWithinPartitions("key", "fp")
               .mapInArrow(link(4 * run_limit), fields))
    return found.where("key IS NULL").union(between).select("a", "b").where("a <> b")


def component_labels(fingerprints: DataFrame, id_col: str, max_bits: int = MAX_BITS) -> DataFrame:
    """For each distinct ``fp``, its component's smallest fingerprint ``root`` and smallest id ``component_id``."""
    values = fingerprints.groupBy("fp").agg(F.min(id_col).alias("first")).checkpoint()
    roots = connected_components(near_links(values, max_bits))
    rooted = values.join(roots, values["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select(
        "fp", "root", "component_id")


def with_fingerprints(df: DataFrame, text_col: str, shingle: int, name: str = "fp") -> DataFrame:
    """All columns of ``df`` and the SimHash of each whole text as column ``name``."""
    return df.withColumn(name, per_text(lambda: lambda text: (fingerprint(text, shingle),), "fp long")(
        F.col(text_col))["fp"])


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included.  NULL, empty and blank texts have fingerprint 0
    and are linked like any other.  Every row of ``df`` gives one row;
    NULL ids never become a ``component_id`` unless the component has no
    other.  An empty table gives no rows; other columns are dropped.
    """
    shared_dir(df.sparkSession)
    marked = with_fingerprints(df.select(id_col, text_col), text_col, shingle).select(id_col, "fp").checkpoint()
    return marked.join(component_labels(marked, id_col, max_bits), "fp").select(
        id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``df`` with one row of each near-duplicate group: the one with the smallest id.

    Rows are numbered and written once with their fingerprints, so groups are
    settled on numbers alone and texts are shuffled only to pick the rows that
    stay.  Of several rows with the smallest id the first one stays; a row
    without an id stays only if its whole group has none.
    """
    path = new_run_dir(df.sparkSession, "near_duplicates")
    with_fingerprints(df, text_col, shingle, "__fp").withColumn("__row", F.monotonically_increasing_id()).write.parquet(
        path)
    marked = df.sparkSession.read.parquet(path)
    rows = marked.select(F.col(id_col).alias("id"), F.col("__fp").alias("fp"), F.col("__row").alias("row"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = rows.join(component_labels(rows, "id", max_bits), "fp").groupBy("root").agg(first.alias("first"))
    return marked.join(kept.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(*df.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most four differing bits."""
    return near_duplicate_groups(documents(spark, folder))
