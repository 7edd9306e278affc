"""Hard negatives for contrastive training: vectors of other labels that score just below a positive."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_lake.session import new_run_dir

CODES = 5  # one-bit codes per vector: the first of the rotated vector, each further one of what is left, rotated again
PLANES = 6  # bits that an anchor's rotated components are rounded to
ROW_BLOCK, ANCHOR_BLOCK = 8192, 16384

INDEX = "id long, label long, vec array<long>, codes array<long>, weights array<double>, rest double"


def random_rotation(width: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]


def pack(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-bit codes of each vector, the vector's alignment with each code, and the length of what they leave.

    A code holds the signs of the rotated vector's components.  Its alignment
    is the vector's share along the code's direction; the remainder is rotated
    and coded again in the same way.
    """
    left, codes, weights = vectors, [], []
    for _ in range(CODES):
        left = left @ rotation.T
        positive = left > 0
        codes.append(pack(positive))
        weights.append(np.abs(left).mean(axis=1))
        left -= np.where(positive, 1, -1) * weights[-1][:, None]
    return np.stack(codes, axis=1), np.stack(weights, axis=1), np.linalg.norm(left, axis=1)


def matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.array(pa.chunked_array(column.chunks if isinstance(column, pa.ChunkedArray) else [column])
                    .combine_chunks().flatten()).reshape(rows, -1)


class CodedBlock:
    """A block of indexed vectors, sorted by label, that bounds and computes their scores with an anchor."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("label")
        self.row, self.id, self.label, self.rest = (rows[c].to_numpy() for c in ("row", "id", "label", "rest"))
        self.vectors = matrix(rows["vec"], len(rows))
        codes = matrix(rows["codes"], len(rows)).view(np.uint64).reshape(len(rows), CODES, -1)
        self.codes = np.ascontiguousarray(codes.transpose(2, 1, 0))  # word, code, row
        self.ones = np.bitwise_count(self.codes).sum(axis=0, dtype=np.int64)
        self.weights = np.ascontiguousarray(matrix(rows["weights"], len(rows)).T)
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)

    def bounds(self, vector: np.ndarray, rotation: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible inner product of ``vector`` with each vector of ``part``.

        Population counts give the exact product of the rounded anchor with
        the coded vectors.  By Cauchy-Schwarz what the codes leave out and the
        rounding add at most the products of their lengths.
        """
        turned = [rotation @ vector]
        for _ in range(CODES - 1):
            turned.append(rotation @ turned[-1])
        turned = np.array(turned)  # code, component
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-300)
        rounded = np.rint((turned - low) / step).astype(np.int64)
        common = np.zeros((CODES, len(self.rest[part])), np.int32)
        for bit in range(PLANES):
            planes = pack((rounded >> bit & 1).astype(bool))
            for word, codes in enumerate(self.codes[:, :, part]):
                common += np.bitwise_count(codes & planes[:, word, None]).astype(np.int32) << bit
        near = low + step * rounded
        products = 2 * (low * self.ones[:, part] + step * common) - near.sum(axis=1, keepdims=True)
        weights, norm = self.weights[:, part], np.linalg.norm(vector)
        estimate = (weights * products).sum(axis=0)
        lost = np.linalg.norm(turned - near, axis=1) * np.sqrt(len(vector))  # a code's signs have this length
        radius = norm * self.rest[part] + lost @ weights + 1e-9 * norm * self.norms[part] + 1e-6
        return estimate - radius, estimate + radius

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.label, [label, label + 1]))

    def best(self, places: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int, int]]:
        """Row, id and score of the ``count`` highest scores; ties by id, then row."""
        order = np.lexsort((self.row[places], self.id[places], -scores))[:count]
        return [(int(self.row[p]), int(self.id[p]), int(s)) for p, s in zip(places[order], scores[order], strict=True)]


def kth_largest(values: np.ndarray, k: int) -> float:
    """The k-th largest value, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def block_positives(block: CodedBlock, anchor: dict, rotation: np.ndarray, count: int) -> Iterator[tuple]:
    """The block's best vectors of the anchor's label, the anchor's own row left out."""
    part = block.same_label(anchor["label"])
    low, high = block.bounds(anchor["vec"], rotation, part)
    other = block.row[part] != anchor["row"]
    places = part.start + np.flatnonzero(other & (high >= kth_largest(low[other], count)))
    for _, vec_id, score in block.best(places, block.vectors[places] @ anchor["vec"], count):
        yield anchor["row"], vec_id, score


def block_negatives(block: CodedBlock, anchor: dict, rotation: np.ndarray, count: int, share: int) -> Iterator[tuple]:
    """For each of the anchor's positives the block's best vectors of other labels within ``share`` percent of it."""
    low, high = block.bounds(anchor["vec"], rotation, slice(0, len(block.id)))
    other = np.ones(len(low), bool)
    other[block.same_label(anchor["label"])] = False
    tops = anchor["scores"]
    possible = np.zeros(len(low), bool)
    for top in set(tops):
        inside = other & (100 * low >= share * top) & (high <= top)
        least = max(share * top / 100, kth_largest(low[inside], count))
        possible |= other & (low <= top) & (high >= least - 1e-6)
    places = np.flatnonzero(possible)
    scores = block.vectors[places] @ anchor["vec"]
    for place, top in enumerate(tops):
        fit = (100 * scores >= share * top) & (scores <= top)
        for _, vec_id, score in block.best(places[fit], scores[fit], count):
            yield anchor["row"], place, vec_id, score


def search(index: DataFrame, anchors: DataFrame, rotation: np.ndarray, find: Callable, fields: str) -> DataFrame:
    """Apply ``find`` to every anchor and every block of the index.

    Index and anchors are dealt into blocks of bounded size; each pair of
    blocks is one group, so neither side has to fit in one task.
    """
    shared = index.sparkSession.sparkContext.broadcast(rotation)  # width x width numbers
    row_blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in
                                 ((index, ROW_BLOCK), (anchors, ANCHOR_BLOCK)))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(own), every)

    names = [f.split()[0] for f in fields.split(", ")]

    def blocks(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            block = CodedBlock(rows)
            for anchor in queries.drop_columns(["rows", "anchors"]).to_pylist():
                found.extend(find(block, anchor | {"vec": np.array(anchor["vec"])}, shared.value))
        columns = zip(*found, strict=True) if found else [[] for _ in names]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    left = dealt(index, "rows", row_blocks, "anchors", anchor_blocks).groupBy("rows", "anchors")
    right = dealt(anchors, "anchors", anchor_blocks, "rows", row_blocks).groupBy("rows", "anchors")
    return left.cogroup(right).applyInArrow(blocks, fields)


def build_index(vectors: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Code all ``id``, ``label``, ``vec`` rows, number them, and store them in the shared folder."""
    shared = vectors.sparkSession.sparkContext.broadcast(rotation)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if n := len(batch):
                codes, weights, rest = encode(matrix(batch["vec"], n).astype(float), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(codes.reshape(n, -1).view(np.int64))), pa.array(list(weights)),
                     pa.array(rest)], [f.split()[0] for f in INDEX.split(", ")])

    path = new_run_dir(vectors.sparkSession, "hard_negatives")
    vectors.mapInArrow(code, INDEX).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        share: int = 80) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest ones of other labels.

    ``vectors`` has columns ``id``, ``label`` (integers) and ``vec`` (array of
    integers).  Scores are inner products; higher ones come first, ties by
    smaller id.  A negative scores at least ``share`` percent of the positive
    and no more than it.  Rows with a NULL in any of these take no part;
    shorter vectors are filled up with zeros; of repeated rows each counts.
    Anchors without positives or fitting negatives give no rows, and so does
    an empty table; other columns are ignored.

    Scores are bounded from stored one-bit codes, and only vectors whose
    bounds do not rule them out are scored, so results are exact.
    """
    whole = ~F.exists("vec", lambda x: x.isNull())
    rows = vectors.select(*[F.col(c).cast("long") for c in ("id", "label")], F.col("vec").cast("array<long>")).where(
        "id IS NOT NULL AND label IS NOT NULL AND vec IS NOT NULL").where(whole)
    width = max(1, rows.agg(F.max(F.size("vec"))).first()[0] or 0)
    filled = F.concat("vec", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vec")))
    rotation = random_rotation(width)
    index = build_index(rows.withColumn("vec", filled), rotation)
    anchors = index.where(is_anchor).select("row", "id", "label", "vec")

    def ranked(found: DataFrame, count: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
        return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= count)

    nearest = ranked(search(index, anchors, rotation, lambda *a: block_positives(*a, positives),
                            "anchor long, other_id long, score long"), positives, "anchor")
    pairs = nearest.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("p"))
    pairs = pairs.select(F.col("anchor").alias("row"), F.col("p.other_id").alias("ids"), F.col("p.score").alias("scores"))
    known = anchors.join(pairs, "row").checkpoint()
    found = ranked(search(index, known, rotation, lambda *a: block_negatives(*a, negatives, share),
                          "anchor long, place long, other_id long, score long"), negatives, "anchor", "place")
    place = F.col("place").cast("int")
    return found.join(known.select(F.col("row").alias("anchor"), "id", "ids", "scores"), "anchor").select(
        F.col("id").alias("anchor_id"), F.get("ids", place).alias("positive_id"), "rank",
        F.col("other_id").alias("negative_id"), F.get("scores", place).alias("positive_score"),
        F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with components in 256ths.

    Every seventh row first moves to the next label, so that labels and
    vectors disagree here and there as in real annotations.  Rows with a
    missing label, vector or component, or one that is not finite, take no
    part.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vec = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), vec.alias("vec"))
    return mine_hard_negatives(vectors, F.col("id") % 100 == 0)
