"""Drawing documents that look like a target: importance resampling over hashed n-grams.

Runs of one and two consecutive words are counted in hashed buckets, over all documents and over all
target texts. A bucket's gain is the logarithm of how much more often the target has it; a document's
weight is the mean gain over its n-grams. Adding Gumbel noise to the weights and taking the highest
sums draws documents without replacement, in proportion to the exponential of their weight. The noise
comes from a hash of the id, so that every run draws the same documents.

A text's separators are first made single spaces. The regex library then finds n-grams with
overlapping matches, held to whole words by what stands around them, and each match's span is hashed
as it stands. A word is a run of digits, letters and signs outside ASCII; A-Z count as lower case.

Null and empty texts have no n-grams and weight 0. Documents of equal id share their noise. A null id
counts as an empty one. Weights and scores are thousandths, as whole numbers.
"""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import slices, strings
from sheetwright.operators.sequence import sequence_numbers
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

SCALE = 1000
# A-Z in lower case, digits, a-z and all bytes of signs outside ASCII; the rest separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
             for b in range(256))
# A whole word (group 1) and, where another one follows, the pair of both (group 0).
RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?: [^ ]++)?")


def hashed_runs(text: str, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its runs of words."""
    spaced = b" ".join(text.encode().translate(FOLD).split())
    found = np.fromiter((crc32(run) for match in RUNS.finditer(spaced, overlapped=True)
                         for run in match.group(1, 0)), np.uint32)
    # the last word has none after it, and its second run is the word again
    return (len(found) + 1) // 2, found[:-1] % np.uint32(buckets)


def bucket_column(text: Column, buckets: int) -> Column:
    """``n_words`` and the ``runs`` of a text as little-endian 32-bit bucket numbers."""

    @F.arrow_udf("struct<n_words: long, runs: binary>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [hashed_runs(text or "", buckets) for part in slices(batch)
                    for text in strings(part)]
            yield pa.StructArray.from_arrays(
                [pa.array([words for words, _ in rows], pa.int64()),
                 pa.array([runs.astype("<u4").tobytes() for _, runs in rows], pa.binary())],
                ["n_words", "runs"])

    return hashed(text)


def count_buckets(runs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all rows of ``runs``. Tasks count their own rows first, and
    a row for each bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         ["bucket", "n"])

    sums = (runs.select("runs").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy(int)] = sums["n"].to_numpy(int)
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, every count being one higher than it is."""
    buckets = len(source)
    share = (target + 1.0) * (source.sum() + buckets)
    return np.floor(SCALE * np.log(share / ((source + 1.0) * (target.sum() + buckets)))).astype(int)


def mean_gain(runs: Column, gains: np.ndarray) -> Column:
    """The mean gain of a document's runs, rounded down; 0 without runs."""

    @F.arrow_udf("long")
    def mean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.frombuffer(row.as_buffer(), "<u4") for row in batch]
            yield pa.array([int(gains[row].sum()) // len(row) if len(row) else 0 for row in found],
                           pa.int64())

    return mean(runs)


def gumbel_noise(document_id: Column, seed: int) -> Column:
    """Noise of a standard Gumbel distribution, the same for an id whenever it is asked for."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(document_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, fewest_words: int = 20,
             buckets: int = 10_000, seed: int = 7, document_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Weigh all ``documents`` by ``target`` and draw ``percent`` of those with enough words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, and ``rank``, the place in which a
    document was drawn, from 1; null if it was not. Of equal scores the smaller id goes first.
    """
    folder = work_path(documents.sparkSession, "importance")
    hashed = materialize(
        documents.select(F.col(document_id).alias("doc_id"),
                         bucket_column(F.col(text), buckets).alias("found"))
        .select("doc_id", "found.*"), f"{folder}/runs")
    wanted = target.select(bucket_column(F.col(text), buckets).alias("found")).select("found.runs")
    gains = bucket_gains(count_buckets(hashed, buckets), count_buckets(wanted, buckets))

    weight = mean_gain(F.col("runs"), gains)
    scored = hashed.select("doc_id", F.expr("length(runs) div 4").alias("n_features"),
                           weight.alias("weight"), (F.col("n_words") >= fewest_words).alias("open"))
    scored = materialize(
        scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)),
        f"{folder}/scores")
    drawn = scored.where("open").count() * percent // 100
    placed = sequence_numbers(scored, [F.desc("open"), F.desc("score"), F.asc("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
