"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_lake.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as rows of ``node`` and ``root``.

    ``links`` holds nodes ``a`` and ``b`` of one orderable type, in any order
    and repetition.  Each round first hangs every node's larger neighbours on
    its smallest one, then does the same for its smaller neighbours, until
    all components are stars.  The number of rounds grows with the logarithm
    of the component size; a round shuffles about one row per node and is
    checkpointed.  Links with a NULL end or equal ends are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        ends = F.array(F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
                       F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        small = large.join(lowest, "a").select(F.inline(ends))
        edges = small.where("a <> b").distinct().checkpoint()
