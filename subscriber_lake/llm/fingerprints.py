"""Document fingerprints that tell which paragraphs two versions of a text do not share."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import documents

PARAGRAPH = re.compile(r"[^\n.!?]{1,256}[\n.!?]*|[\n.!?]+")
PARTITION_BYTES, MAX_PARTITIONS = 16 << 20, 20_000
BLOCK = 256
CELL = np.dtype([("count", "<i2"), ("check", "<u2"), ("digest", "<u4")])
_REPEAT = np.uint64(0x9E3779B97F4A7C15)
_PARTS = [np.uint64(c) for c in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def paragraph_digests(text: str) -> np.ndarray:
    """A 32-bit digest of each paragraph, all different.

    A paragraph here is a sentence or line, or 256 characters of a longer one,
    so an edit changes few of them.  The second and later occurrences of the
    same paragraph get digests of their own.
    """
    digests = np.array([xxhash.xxh64_intdigest(p) for p in PARAGRAPH.findall(text)], np.uint64)
    digests.sort()
    first = np.searchsorted(digests, digests)
    digests += (np.arange(len(digests)) - first).astype(np.uint64) * _REPEAT
    return np.unique((digests >> np.uint64(32)).astype(np.uint32))


def _check(digests: np.ndarray) -> np.ndarray:
    x = digests.astype(np.uint64) * _PARTS[0]
    return ((x ^ (x >> np.uint64(29))) * _PARTS[1] >> np.uint64(48)).astype(np.uint16)


class Sketches:
    """Invertible Bloom lookup sketches of several sets of digests.

    Every digest goes to one cell in each third of its set's sketch.  A cell
    holds the number of its digests, their sum and the sum of their check
    values, so sketches can be subtracted cell by cell.  A third has a power
    of two cells, which lets a sketch be folded to half its size.
    """

    def __init__(self, thirds: np.ndarray, cells: np.ndarray | None = None):
        self.thirds = np.asarray(thirds, np.int64)
        self.starts = np.r_[0, 3 * np.cumsum(self.thirds)]
        self.cells = np.zeros(self.starts[-1], CELL) if cells is None else cells

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> Sketches:
        """The smallest sketches from which each whole set can be recovered; those that fail are made larger."""
        thirds = np.array([1 << max(0, int(5 * len(s)) // 12).bit_length() for s in sets], np.int64)
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        digests = np.concatenate([np.zeros(0, np.uint32), *sets])
        while True:
            made = cls(thirds)
            made._add(rows, digests, np.ones(len(rows), np.int64))
            _, _, whole = cls(thirds, made.cells.copy()).peel()
            if whole.all():
                return made
            thirds = np.where(whole, thirds, 2 * thirds)

    @classmethod
    def read(cls, texts: list[str]) -> Sketches:
        """Sketches from their strings."""
        data = [base64.b64decode(t) for t in texts]
        return cls([len(d) // CELL.itemsize // 3 for d in data], np.frombuffer(b"".join(data), CELL).copy())

    def texts(self) -> list[str]:
        """Each sketch as a string; equal sets have equal strings."""
        data, ends = self.cells.tobytes(), (self.starts * CELL.itemsize).tolist()
        return [base64.b64encode(data[a:b]).decode() for a, b in zip(ends, ends[1:], strict=False)]

    def _add(self, rows: np.ndarray, digests: np.ndarray, counts: np.ndarray) -> None:
        third = self.thirds[rows]
        for part, factor in enumerate(_PARTS):
            place = ((digests.astype(np.uint64) * factor) >> np.uint64(32)).astype(np.int64) & (third - 1)
            at = self.starts[rows] + part * third + place
            np.add.at(self.cells["count"], at, counts.astype(np.int16))
            np.add.at(self.cells["digest"], at, digests * counts.astype(np.uint32))
            np.add.at(self.cells["check"], at, _check(digests) * counts.astype(np.uint16))

    def sizes(self) -> np.ndarray:
        """Number of digests in each set."""
        total = np.r_[0, np.cumsum(self.cells["count"], dtype=np.int64)]
        return (total[self.starts[1:]] - total[self.starts[:-1]]) // 3

    def fold(self, thirds: np.ndarray) -> Sketches:
        """The same sets in smaller sketches."""
        folded = Sketches(thirds)
        rows = np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)
        at = np.arange(len(self.cells)) - self.starts[rows]
        part, place = at // self.thirds[rows], at % self.thirds[rows]
        at = folded.starts[rows] + part * folded.thirds[rows] + place % folded.thirds[rows]
        for name in CELL.names:
            np.add.at(folded.cells[name], at, self.cells[name])
        return folded

    def subtract(self, other: Sketches) -> None:
        """Leave in each sketch what it and the one of ``other``, of equal size, do not share."""
        for name in CELL.names:
            self.cells[name] -= other.cells[name]

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out digests that stand alone in a cell until none is left.

        Returns the row and the digest of each one, and which rows came out empty, so whole.
        """
        row_of = np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)
        rows, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for _ in range(len(self.cells) + 1):
            alone = np.flatnonzero(np.abs(self.cells["count"]) == 1)
            sign = self.cells["count"][alone]
            digest = self.cells["digest"][alone] * sign.astype(np.uint32)
            true = self.cells["check"][alone] * sign.astype(np.uint16) == _check(digest)
            if not true.any():
                break
            # The same digest may stand alone in all its three cells.
            _, first = np.unique(row_of[alone[true]] << 32 | digest[true], return_index=True)
            row, digest, sign = row_of[alone[true]][first], digest[true][first], sign[true][first]
            rows.append(row)
            digests.append(digest)
            self._add(row, digest, -sign.astype(np.int64))
        whole = np.ones(len(self.thirds), bool)
        whole[row_of[self.cells != np.zeros(1, CELL)]] = False
        return np.concatenate(rows), np.concatenate(digests), whole


def differing_paragraphs(first: list[str], second: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each pair of fingerprints the paragraph digests that only one text has, and the paragraphs of both.

    The larger sketch is folded to the size of the smaller one and the two are
    subtracted, which is enough for versions of one text.  Pairs that differ
    too much for that size are settled by recovering both texts' digests from
    their own, larger sketches.
    """
    a, b = Sketches.read(first), Sketches.read(second)
    thirds = np.minimum(a.thirds, b.thirds)
    difference = a.fold(thirds)
    difference.subtract(b.fold(thirds))
    sizes = a.sizes() + b.sizes()
    rows, digests, whole = difference.peel()
    keep = whole[rows]
    keys = [rows[keep] << 32 | digests[keep]]
    if not whole.all():
        both = []
        for sketches in (a, b):
            rows, digests, _ = sketches.peel()
            both.append((rows << 32 | digests)[~whole[rows]])
        keys.append(np.setxor1d(*both))
    found = np.sort(np.concatenate(keys))
    ends = np.searchsorted(found >> 32, np.arange(1, len(first)))
    return np.split((found & 0xFFFFFFFF).astype(np.uint32), ends), sizes


def likeness(first: list[str], second: list[str]) -> list[float]:
    """Share of paragraphs that two fingerprinted texts have in common: 1 for equal texts, 0 for nothing shared."""
    differing, sizes = differing_paragraphs(first, second)
    return [1 - len(d) / n if n else 1.0 for d, n in zip(differing, sizes.tolist(), strict=True)]


def compare_block(block: list[tuple], following: str) -> dict[str, list]:
    """Compare each (id, text) with its edited text and with the next text; ``following`` comes after the last."""
    texts = [text for _, text in block] + [following]
    edited = []
    for text, after in zip(texts, texts[1:], strict=False):
        changed = len(text) // 4
        edited.append(text[:len(text) - changed] + after[:changed])
    fingerprints, edited_fingerprints = (Sketches.of([paragraph_digests(t) for t in x]).texts() for x in (texts, edited))
    return {
        "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": fingerprints[:-1],
        "edited_fingerprint": edited_fingerprints,
        "near_edited": likeness(fingerprints[:-1], edited_fingerprints),
        "near_next": likeness(fingerprints[:-1], fingerprints[1:]),
    }


def in_id_order(df: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """Rows partitioned and sorted by id, each partition followed by the row that comes after it.

    Ids at which partitions begin are taken from the data, and the rows with
    those ids are also sent, marked ``after``, to the partition before.  The
    text of the very first row is returned for the last one.
    """
    size, low, missing = df.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.min(id_col),
                                F.count_if(F.col(id_col).isNull())).first()
    first = df.where(F.col(id_col).isNull() if missing else F.col(id_col) == F.lit(low))
    first = first.agg(F.min(F.coalesce(text_col, F.lit("")))).first()[0] or ""
    parts = min(size // PARTITION_BYTES, MAX_PARTITIONS) + 1  # the driver holds one id for each
    shares = F.lit([i / parts for i in range(1, parts)] or [0.5])
    starts = df.agg(F.percentile_approx(id_col, shares, F.lit(max(10_000, 10 * parts)))).first()[0] or []
    starts = np.unique(np.array(starts, np.int64))

    @F.pandas_udf("array<int>")
    def parts_of(ids):
        numbers = ids.fillna(np.iinfo(np.int64).min).astype("int64").to_numpy()
        part = np.searchsorted(starts, numbers, "right")
        begins = np.isin(numbers, starts)
        return ids.__class__([[p, p - 1] if b else [p] for p, b in zip(part.tolist(), begins, strict=True)])

    text = F.coalesce(text_col, F.lit(""))
    placed = df.select(F.col(id_col).alias("id"), text.alias("text"), F.posexplode(parts_of(id_col)).alias("after", "p"))
    dealt = placed.repartitionById(len(starts) + 1, F.col("p"))
    return dealt.sortWithinPartitions("after", F.col("id").asc_nulls_first(), "text").drop("p"), first


def edit_fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and a copy whose last quarter comes from the next text by id.

    Returns the id, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    likeness of the text to its edited copy and to the next text.  Ids are
    integers.  Rows with equal ids follow each other by text, NULL ids come
    first, a NULL text is empty, and after the last row comes the first.  An
    empty table gives no rows; other columns are dropped.  Texts are shuffled
    once and each task streams over its sorted share.
    """
    ordered, first = in_id_order(df, id_col, text_col)
    schema = pa.schema([("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(block: list[tuple], following: str) -> pa.RecordBatch:
            columns = pa.Table.from_pydict(compare_block(block, following), schema)
            return columns.add_column(0, id_col, pa.array([i for i, _ in block], "int64")).to_batches()[0]

        waiting: list[tuple] = []
        following = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                for i, text, after in zip(*(part[c].to_pylist() for c in ("id", "text", "after")), strict=True):
                    if not after:
                        waiting.append((i, text))
                    elif following is None:
                        following = text
                if len(waiting) > BLOCK:
                    yield output(waiting[:-1], waiting[-1][1])
                    waiting = waiting[-1:]
        if waiting:
            yield output(waiting, first if following is None else following)

    return ordered.mapInArrow(compare, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return edit_fingerprints(documents(spark, folder))
