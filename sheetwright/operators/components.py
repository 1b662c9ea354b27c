"""Connected components in a logarithmic number of rounds.

Each round every node points to its smallest neighbour, pointers are followed to their ends by
doubling, and the edges are redrawn between those ends. What a round merges is never looked at
again, at least half of the nodes that still have edges go with every round, and a chain of any
length takes no more rounds than a star. Every step is checkpointed to the shared checkpoint
folder, so a lost executor only costs the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where("src != dst").distinct())


def _ends(pointers: DataFrame) -> DataFrame:
    """Follow pointers (``src`` to ``end``) until each leads to a node that has none further."""
    while True:
        onward = pointers.select(F.col("src").alias("end"), F.col("end").alias("further"))
        pointers = (pointers.join(onward, "end")
                    .select("src", F.col("further").alias("end"),
                            (F.col("further") != F.col("end")).alias("moved"))).checkpoint()
        if pointers.where("moved").isEmpty():
            return pointers.select("src", "end")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``node`` with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (direction ignored), which
    are nodes.
    """
    if checkpoint_dir(nodes.sparkSession) is None:
        raise RuntimeError("connected_components needs spark.checkpoint.dir to cut lineage")
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    left = _both_ways(edges).checkpoint()
    while not left.isEmpty():
        ends = _ends(left.groupBy("src").agg(F.min("dst").alias("end"))
                     .select("src", F.least("src", "end").alias("end")))
        labels = (labels.join(ends, labels["label"] == ends["src"], "left")
                  .select("node", F.coalesce("end", "label").alias("label"))).checkpoint()
        merged = left.join(ends, "src").select(F.col("end").alias("from"), "dst")
        left = (merged.join(ends, merged["dst"] == ends["src"])
                .where("from != end")
                .select(F.col("from").alias("src"), F.col("end").alias("dst"))
                .distinct()).checkpoint()
    return labels
