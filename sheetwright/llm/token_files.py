"""Token ids as files of fixed-width bit-packed integers.

A training run reads tokens at random places, so every id takes the same few bits, the fewest
that hold the vocabulary. A file is

    magic, bits for each id (1 byte), ids in a block (4 bytes)
    blocks of packed ids, the last one filled up with zeros
    byte offset of each block, id of each document, first token of each document (8 bytes each)
    number of blocks, number of documents, number of tokens (8 bytes each)

with all integers little-endian. Eight ids fill ``bits`` whole bytes, which lets numpy pack and
unpack whole blocks at once.

Files are written by the tasks themselves, under names that no other attempt uses. Only files
that the manifest names count, so an attempt that was lost leaves nothing a reader sees.

Documents are ordered by id, nulls first; those of equal id stand next to each other in any
order. A document without text has its end token alone. An empty table gives no files.
"""

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import raw_bytes

MAGIC = b"TOKPACK1"
HEAD = "<8sBI"
TAIL = "<qqq"
HEAD_BYTES, TAIL_BYTES = struct.calcsize(HEAD), struct.calcsize(TAIL)
BLOCK = 4096
READ_TOKENS = 256 * BLOCK
MANIFEST = "part int, path string, documents long, tokens long"


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids, whose number must be a multiple of eight, lowest bits first."""
    groups = ids.reshape(-1, 8)
    out = np.zeros((len(groups), bits), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = groups[:, k].astype(np.uint64) << np.uint64(shift)
        for j in range((shift + bits + 7) // 8):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids in bytes made by ``pack``."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    out = np.empty((len(packed), 8), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for j in range((shift + bits + 7) // 8):
            value |= packed[:, byte + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & mask
    return out.ravel()


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each document; ``ends`` are the documents' offsets, from 0 on."""
    documents = len(ends) - 1
    out = np.full(len(ids) + documents, end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(documents), np.diff(ends))] = ids
    return out, ends + np.arange(documents + 1)


def write_token_files(documents: DataFrame, ids: Column, folder: str, vocabulary_size: int,
                      end_id: int, id_column: str = "doc_id") -> DataFrame:
    """Write the token ids of all documents in ascending order of ``id_column``, one file for
    each partition; returns the files' manifest, in order of ``part``.

    ``ids`` is a column of ids as little-endian unsigned 32-bit integers, made from the
    documents' columns. The caller writes the manifest before reading it twice, as each
    evaluation writes the files anew.
    """
    bits = bits_for(vocabulary_size)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, names, starts, left, tokens, blocks = None, [], [], np.zeros(0, np.uint32), 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                part = TaskContext.get().partitionId()
                path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
                store, place = fs.FileSystem.from_uri(path)
                store.create_dir(place.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(place)
                out.write(struct.pack(HEAD, MAGIC, bits, BLOCK))
            data, ends = raw_bytes(batch.column(1))
            values, ends = with_end(data.view("<u4"), ends // 4, end_id)
            if len(values) and int(values.max()) >> bits:
                raise ValueError("a token id is outside the vocabulary")
            names.append(batch.column(0))
            starts.append(ends[:-1] + tokens)
            tokens += len(values)
            left = np.concatenate([left, values])
            whole = len(left) // BLOCK * BLOCK
            out.write(pack(left[:whole], bits))
            left, blocks = left[whole:], blocks + whole // BLOCK
        if out is None:
            return
        if len(left):
            out.write(pack(np.pad(left, (0, BLOCK - len(left))), bits))
            blocks += 1
        names = pa.chunked_array(names, pa.int64())
        # a null id is kept as the smallest integer, which sorts first as nulls do
        names = names.fill_null(np.iinfo(np.int64).min).to_numpy()
        out.write((HEAD_BYTES + np.arange(blocks) * (BLOCK * bits // 8)).astype("<i8").tobytes())
        out.write(names.astype("<i8").tobytes())
        out.write(np.concatenate(starts).astype("<i8").tobytes())
        out.write(struct.pack(TAIL, blocks, len(names), tokens))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [path],
            "documents": pa.array([len(names)], pa.int64()),
            "tokens": pa.array([tokens], pa.int64())})

    ordered = (documents.repartitionByRange(F.col(id_column).asc_nulls_first())
               .sortWithinPartitions(F.col(id_column).asc_nulls_first())
               .select(F.col(id_column).cast("long").alias("id"), ids.alias("ids")))
    return ordered.mapInArrow(write, MANIFEST)


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        magic, self.bits, self.block = struct.unpack(HEAD, self.file.read_at(HEAD_BYTES, 0))
        size = self.file.size()
        blocks, documents, self.tokens = struct.unpack(
            TAIL, self.file.read_at(TAIL_BYTES, size - TAIL_BYTES))
        if magic != MAGIC:
            raise ValueError(f"{path} isn't a token file")
        index = np.frombuffer(self.file.read_at(8 * (blocks + 2 * documents),
                              size - TAIL_BYTES - 8 * (blocks + 2 * documents)), "<i8")
        self.offsets, self.names = index[:blocks], index[blocks:blocks + documents]
        self.starts = np.append(index[blocks + documents:], self.tokens)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, reading only the blocks that hold them."""
        if end <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block, (end - 1) // self.block
        size = self.block * self.bits // 8
        data = self.file.read_at(int(self.offsets[last] - self.offsets[first]) + size,
                                 int(self.offsets[first]))
        return unpack(data, self.bits)[start - first * self.block:end - first * self.block]


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row for each document of the files: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(batch.column(c).to_pylist() for c in ("path", "before"))):
                file = TokenFile(path)
                cuts = np.flatnonzero(np.diff(file.starts[:-1] // READ_TOKENS, prepend=-1))
                for a, b in zip(cuts, [*cuts[1:], len(file.names)]):
                    starts = file.starts[a:b + 1]
                    data = file.ids(int(starts[0]), int(starts[-1])).astype("<u4").tobytes()
                    ends = pa.py_buffer(((starts - starts[0]) * 4).astype(np.int64))
                    ids = pa.Array.from_buffers(pa.large_binary(), b - a,
                                                [None, ends, pa.py_buffer(data)])
                    names = file.names[a:b]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(names, mask=names == np.iinfo(np.int64).min),
                        "start": starts[:-1] + before, "n_tokens": np.diff(starts),
                        "ids": ids.cast(pa.binary())})

    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("part", "path", F.coalesce(before, F.lit(0)).alias("before"))
    # the manifest has a row for each file; a fixed number of parts keeps Spark from reading all
    # files in one task because their names are short
    return (files.repartition(max(1, manifest.count()), "path").select("path", "before")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
