"""Bounded samples of labelled texts to fit a classifier on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPREAD = 1 << 20


def sample_ids(labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each ``label``, chosen by the hash of their ``id``. Tasks choose
    among their own rows first, so labels with very many rows cost little."""
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("id"), "id"))
    return (labels.where("id is not null and label is not null").withColumn("place", place)
            .where(F.col("place") <= per_label).drop("place"))


def sample_by_label(rows: DataFrame, per_label: int, most_labels: int) -> DataFrame:
    """At most ``per_label`` different texts of each of the ``most_labels`` most frequent labels,
    chosen by their hash.

    ``rows`` has the columns ``text`` and ``label``; rows without either are left out. Rare
    labels give all they have. A first pass counts the labels, so that only about twice as many
    texts as wanted are moved.
    """
    rows = rows.select("text", "label").where("text is not null and label is not null")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count()
              .orderBy(F.desc("count"), "label").limit(most_labels).collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for label, n in counts.items()
                           for x in (label, int(min(1.0, 2 * per_label / n + 0.001) * SPREAD))])
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    few = (hashed.where(F.pmod("hash", F.lit(SPREAD)) <= share[F.col("label")])
           .dropDuplicates(["hash", "label"]))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    return few.withColumn("place", place).where(F.col("place") <= per_label).select("text", "label")
