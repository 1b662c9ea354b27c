"""Benchmark items inside documents: size-partitioned MinHash containment search.

An item of a few dozen words in a document of thousands has a tiny Jaccard similarity with it,
so comparing MinHash signatures of both would miss it. What counts is containment: the share of
the item's five-word shingles that the document has. A shingle that is the smallest of an item
under a random order is in the document with just that probability. So only items get a
signature, their smallest shingle hashes, and each document's shingles are looked up in it.

Items are partitioned by size, in powers of two. With up to 2^k shingles and a threshold t, an
item that a document contains lacks at most (1 - t) * 2^k of them there, so a signature of one
more can't be missed; from ``LONGEST`` on, the odds of a miss are below (1 - t) ^ LONGEST.
Candidates are then checked on all shingles.

Words are runs of letters and digits in lower case. An item of fewer than five words is one shingle,
which is looked up among the runs of as many words in the documents; a text without words has none
and matches nothing. Documents of equal id are judged as
one. Only DataFrame functions run here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

SHINGLE = 5
LONGEST = 64
BROADCAST_ROWS = 1_000_000


def shingle_rows(rows: DataFrame, key: str, text: str, lengths: Sequence[int] = ()) -> DataFrame:
    """One row (``key``, ``shingle``) for each place of a shingle, hashed. Texts of fewer than five
    words are one shingle. Runs of the further ``lengths``, under five words, are listed as well."""
    cleaned = F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " "))
    words = rows.select(F.col(key).alias(key), F.split(cleaned, " ").alias("words"))

    def runs(length: int, shorter: Column) -> DataFrame:
        starts = F.when(F.size("words") >= length,
                        F.sequence(F.lit(0), F.size("words") - length)).otherwise(shorter)
        hashed = F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(length)])
        return words.select(key, "words", F.explode(starts).alias("at")).select(
            key, hashed.alias("shingle"))

    found = runs(SHINGLE, F.when(F.col("words")[0] != "", F.array(F.lit(0))))
    for length in lengths:
        found = found.unionByName(runs(length, F.lit(None)))
    return found


def short_lengths(items: DataFrame) -> list[int]:
    """How many words the items of fewer than five words have."""
    words = F.size(F.split(F.trim(F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ")), " "))
    return sorted(row[0] for row in items.where("text is not null").select(words.alias("n"))
                  .where(F.col("n") < SHINGLE).distinct().collect())


def signatures(items: DataFrame, threshold: float) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size partition asks for."""
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    length = F.least(F.floor(largest * (1 - threshold)) + 1, F.lit(LONGEST))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("shingle"))
    return (items.withColumn("place", place).where(F.col("place") <= length)
            .select("item_id", "shingle"))


def _small(table: DataFrame) -> DataFrame:
    """Hint a broadcast where the table's counted rows allow it; else Spark joins by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_contained(documents: DataFrame, items: DataFrame, threshold: float = 0.75,
                   document_id: str = "doc_id", document_text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) of which the document has at least ``threshold`` of the
    item's shingles, with both counts and their quotient ``containment``."""
    spark = documents.sparkSession
    folder = work_path(spark, "contamination")
    documents = documents.select(F.col(document_id).alias("doc_id"),
                                 F.col(document_text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    known = shingle_rows(items, "item_id", "text").distinct()
    sizes = F.count("*").over(Window.partitionBy("item_id"))
    known = materialize(known.withColumn("n_shingles", sizes), f"{folder}/items")

    signature = materialize(signatures(known, threshold), f"{folder}/signatures")
    short = short_lengths(items)
    found = (shingle_rows(documents, "doc_id", "text", short).join(_small(signature), "shingle")
             .select("doc_id", "item_id").distinct())
    candidates = materialize(found, f"{folder}/candidates")

    # Written first, so that Spark knows how large the candidates are when it plans the join.
    suspects = candidates.select(F.col("doc_id").alias("suspect")).distinct()
    again = documents.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
    shared = (shingle_rows(again, "doc_id", "text", short).join(_small(known), "shingle")
              .groupBy("doc_id", "item_id", "n_shingles")
              .agg(F.count_distinct("shingle").alias("n_shared")))
    pairs = candidates.select(F.col("doc_id").alias("d"), F.col("item_id").alias("i"))
    return (shared.where(F.col("n_shared") >= threshold * F.col("n_shingles"))
            .join(pairs, F.col("doc_id").eqNullSafe(F.col("d"))
                  & F.col("item_id").eqNullSafe(F.col("i")), "left_semi")
            .select("doc_id", "item_id", "n_shared", "n_shingles",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def remove_contained(documents: DataFrame, items: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The documents, in all their columns, without those that contain an item."""
    hits = find_contained(documents, items, threshold).select(F.col("doc_id").alias("hit"))
    hits = materialize(hits.distinct(), work_path(documents.sparkSession, "contaminated"))
    return documents.join(hits, documents["doc_id"].eqNullSafe(hits["hit"]), "left_anti")
