"""Lines that many documents repeat, such as menus and footers: found, and left out.

A line's key is the line without ASCII blanks at its ends and with A-Z in lower case. A key of at
least ``shortest`` characters that at least ``holders`` documents hold loses its lines in all of
them but the one of the largest id.

Keys are hashed, spread over the cluster in ranges, and sorted by hash, falling document id and
position. A range is then read as a stream in which a key's first document is the one that keeps its
lines. A key that very many documents hold fills several ranges; what a range can't decide about the
keys at its two ends is settled afterwards from at most ``holders`` documents a range. No text is
moved for any of this. What comes back for each document is a compressed bitmap of the lines to keep.

A null or empty text is one empty line. Rows of equal id and text share one bitmap; rows of equal id
and different texts count as one document. Rows without an id count for nothing and lose no line.
"""

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import slices, strings
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

BLANKS = " \t\n\v\f\r"


def line_keys(text: Column, shortest: int) -> Column:
    """The distinct hashed keys of a text's lines, each with the numbers of its lines from 0."""

    @F.arrow_udf("array<struct<key: binary, lines: array<int>>>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("key", pa.binary()), ("lines", pa.list_(pa.int32()))]))
        for batch in batches:
            rows = []
            for part in slices(batch):
                for text in strings(part):
                    found = {}
                    for number, line in enumerate((text or "").split("\n")):
                        line = line.strip(BLANKS)
                        if len(line) >= shortest:
                            key = blake2b(line.encode().lower(), digest_size=16).digest()
                            found.setdefault(key, []).append(number)
                    rows.append([{"key": key, "lines": lines} for key, lines in found.items()])
            yield pa.array(rows, kind)

    return keys(text)


def read_range(holders: int):
    """Reads one range of ``key``, ``id``, ``copy`` and ``lines``, sorted by key and falling id.

    Rows of lines that go come back without their key. Rows that only the neighbouring ranges can
    decide keep it, and so do rows without lines, which name documents that hold such a key.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, known, undecided, at_start, schema = None, [], [], True, None

        def at_the_edge() -> list[tuple]:
            return [(key, *row) for row in undecided] + [(key, row, None, None) for row in known]

        for batch in batches:
            out, schema = [], batch.schema
            for row_key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if row_key != key:
                    if key is not None:
                        out += at_the_edge() if at_start else []
                        at_start = False
                    key, known, undecided = row_key, [], []
                if len(known) < holders and (not known or known[-1] != row[0]):
                    known.append(row[0])
                    if len(known) == holders:  # enough: only the first one's lines may stay
                        out += [(None, *other) for other in undecided if other[0] != known[0]]
                        undecided = [other for other in undecided if other[0] == known[0]
                                     and at_start]
                if len(known) < holders or row[0] == known[0]:
                    undecided.append(row)
                else:
                    out.append((None, *row))
            yield _batch(out, schema)
        if key is not None:
            yield _batch(at_the_edge(), schema)

    return stream


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(column), field.type) for column, field in zip(columns, schema)],
        names=schema.names)


def keep_bitmap(dropped: Column) -> Column:
    """The lines to keep as compressed bits, up to the last line of ``dropped`` (an array of
    arrays of line numbers). Later lines are kept."""

    @F.arrow_udf("binary")
    def bitmaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for row in batch:
                lines = row.values.flatten().to_numpy(zero_copy_only=False)
                keep = np.ones(8 * (int(lines.max()) // 8 + 1), bool)
                keep[lines] = False
                rows.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.array(rows, pa.binary())

    return bitmaps(dropped)


def find_repeated(documents: DataFrame, holders: int = 3, shortest: int = 20,
                  document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document that loses lines: its ``id``, ``copy`` (a hash of its text, which
    tells rows of equal id apart) and the bitmap ``keep``."""
    folder = work_path(documents.sparkSession, "repeated-lines")
    lines = materialize(
        documents.select(F.col(document_id).alias("id"), F.xxhash64(text).alias("copy"),
                         F.explode(line_keys(F.col(text), shortest)).alias("line"))
        .where("id is not null").select("line.key", "id", "copy", "line.lines"),
        f"{folder}/lines")
    order = [F.col("key"), F.desc("id"), F.col("copy"), F.col("lines")[0]]
    read = materialize(
        lines.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(read_range(holders), lines.schema), f"{folder}/read")
    edges = (read.where("key is not null").groupBy("key")
             .agg(F.max("id").alias("keeper"), F.count_distinct("id").alias("known"))
             .where(F.col("known") >= holders).select("key", "keeper"))
    settled = (read.where("key is not null and lines is not null").join(edges, "key")
               .where("id < keeper"))
    dropped = read.where("key is null").select("id", "copy", "lines").unionByName(
        settled.select("id", "copy", "lines"))
    return (dropped.groupBy("id", "copy").agg(F.collect_list("lines").alias("dropped"))
            .select("id", "copy", keep_bitmap(F.col("dropped")).alias("keep")))


def kept_lines(text: Column, keep: Column) -> Column:
    """A text without the lines that its bitmap drops, and their number: ``text``, ``n_dropped``.
    Without a bitmap both are null."""

    @F.arrow_udf("struct<text: string, n_dropped: long>")
    def kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        rows = []
        for row, bitmap in enumerate(bitmaps):
            if not bitmap.is_valid:
                rows.append(None)
                continue
            lines = (texts[row].as_py() or "").split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))
            stays = np.ones(len(lines), bool)
            stays[:len(bits)] = bits[:len(lines)]
            rows.append({"text": "\n".join(line for line, stay in zip(lines, stays) if stay),
                         "n_dropped": int((~stays).sum())})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_dropped", pa.int64())]))

    return kept(F.when(keep.isNotNull(), text), keep)


def drop_repeated(documents: DataFrame, holders: int = 3, shortest: int = 20,
                  document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of the documents as the struct ``document``, with the ``text`` that is left of it
    and ``n_dropped``, the number of lines left out."""
    found = materialize(find_repeated(documents, holders, shortest, document_id, text),
                        work_path(documents.sparkSession, "line-bitmaps"))
    rows = documents.select(F.struct("*").alias("document"), F.col(document_id).alias("id"),
                            F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    return (rows.join(found, ["id", "copy"], "left")
            .withColumn("kept", kept_lines(F.col("text"), F.col("keep")))
            .select("document", F.coalesce("kept.text", "text", F.lit("")).alias("text"),
                    F.coalesce("kept.n_dropped", F.lit(0)).alias("n_dropped")))
