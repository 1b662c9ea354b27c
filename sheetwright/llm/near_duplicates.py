"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
least the threshold. A signature is 40 MinHash values of 16 bits, cut into 10 chunks of 4. By
the pigeonhole principle two signatures that differ in at most 19 values have a chunk with at most
one difference, and enumerating the allowed error, by leaving out each of a chunk's values in
turn, gives them a common key. So no pair within that distance is missed; a pair of similarity
0.75 shares no key with odds of about one in a million. Links are confirmed on whole shingle sets.

Classes are what counts, not pairs, and large groups of copies are kept from growing by the
square. Documents of equal shingle sets are one from the start. Of those that share a key, each is
first compared with the most central member, which joins most copies. That member has then met all
others of the key and leaves it; keys whose other members are all in one class are done with. Among
the rest, the shingles that no other document holds are counted.
They can't be shared, so they bound from above how similar a document can be to any other; heavily
edited copies drop out without a comparison. Then again central members meet all others of their
keys and leave, ``GROWTH`` times as many with every pass, until no key has members of several
classes. So every two documents that share a key are compared, unless they are in one class
already or the bound rules out a link. Only members that stay unlike each other cost a comparison
for each pair. Copies share many keys; a pair meets under the first of them alone.

Beside its signature each set has the parity of how many of its shingles fall on each of 1024 places.
Every shingle that only one of two sets has flips one parity, so the number of unequal parities bounds
from below by how much the sets differ, and rules out most pairs that only look like copies.

Words are separated by ASCII blanks, with A-Z in lower case. A text of fewer than five words is one
shingle. Texts without words have no shingles and are linked with nothing. Repeated rows count once.
Ids name one text each: different texts under one id are taken for linked. Rows without an id are
left out.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import raw_bytes, slices
from sheetwright.operators.components import connected_components
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

SHINGLE, CHUNKS, CHUNK = 5, 10, 4
VALUES = CHUNKS * CHUNK
PARITIES = 1024
GROWTH = 256
LIKELY = 16  # of 40 equal values; a pair of similarity 0.75 has fewer with odds below 1e-6

_DRAW = np.random.default_rng(20_011)
FACTORS = _DRAW.integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the number of words before each text.

    A word's hash is the sum over its bytes of a mixed value of the byte and its place.
    """
    blank = BLANK[data]
    start = ~blank
    inner = np.ones(len(data), bool)
    inner[ends[:-1][ends[:-1] < len(data)]] = False  # a text starts a word whatever came before
    start[1:] &= blank[:-1] | ~inner[1:]
    at = np.flatnonzero(start)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data)) - np.repeat(at, np.diff(np.append(at, len(data)))) if at[0] == 0 \
        else np.arange(len(data)) - np.concatenate(
            [np.zeros(at[0], np.int64), np.repeat(at, np.diff(np.append(at, len(data))))])
    values = mix((place.astype(np.uint64) << np.uint64(8)) | FOLD[data] | np.uint64(1 << 60))
    values[blank] = 0
    return mix(np.add.reduceat(values, at)), np.searchsorted(at, ends)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(*raw_bytes(texts))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(SHINGLE, len(words))):
        rolled[:len(words) - k] += words[k:] * FACTORS[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(rolled[a:b - SHINGLE + 1]))
        elif b > a:
            out.append(mix(np.array([sum(int(w) * int(f) for w, f in zip(words[a:b], FACTORS))
                                     + int(b - a) & (1 << 64) - 1], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketch(text: Column) -> Column:
    """Of each text's shingle set the size, a hash, the signature, a 64-bit integer a chunk, and the
    parities, packed into 64-bit integers."""

    @F.arrow_udf("struct<n: long, same: long, signature: array<long>, parity: array<long>>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, same, signatures, parities = [], [], [], []
            for part in slices(batch):
                for shingles in shingle_sets(part):
                    sizes.append(len(shingles))
                    same.append(int(mix(shingles * FACTORS[0]).sum(dtype=np.uint64)
                                    .astype(np.int64)))
                    values = np.full(VALUES, np.iinfo(np.uint64).max)
                    for a in range(0, len(shingles), 1 << 16):
                        some = shingles[a:a + (1 << 16)]
                        values = np.minimum(values, [(some * f).min() for f in FACTORS])
                    signatures.append((mix(values) & np.uint64(0xFFFF)).astype("<u2").view("<i8"))
                    places = np.bincount(shingles >> np.uint64(54), minlength=PARITIES)
                    parities.append(np.packbits(places & 1).view("<i8"))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(same, pa.int64()),
                 pa.array(signatures, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                ["n", "same", "signature", "parity"])

    return sketches(text)


def chunk_keys(signature: Column) -> Column:
    """The keys of a signature: each chunk without each of its values. Key ``place`` leaves out value
    ``place % CHUNK`` of chunk ``place // CHUNK``."""

    @F.arrow_udf("array<long>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy().astype("<i8").view("<u2").astype(np.uint64)
            chunks = values.reshape(-1, CHUNKS, 1, CHUNK)
            left_out = np.eye(CHUNK, dtype=bool)
            spread = np.where(left_out, np.uint64(1 << 16), chunks) + np.uint64(1)
            names = (spread * FACTORS[:CHUNK]).sum(axis=-1, dtype=np.uint64)
            names += np.arange(CHUNKS, dtype=np.uint64)[:, None] * FACTORS[CHUNK]
            names = mix(names).astype(np.int64).reshape(len(batch), -1)
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * CHUNKS * CHUNK, names.ravel())

    return keys(signature)


def unlike(chunk: Column, value: int) -> Column:
    """Whether two chunks, of which ``chunk`` is the exclusive or, differ in a value."""
    return chunk.bitwiseAND(0xFFFF << 16 * value if value < 3 else -1 << 48) != 0


def meet_first(left: Column, right: Column, place: Column) -> Column:
    """Whether two signatures that share the key ``place`` share none before it, and have enough
    values in common for a link."""
    differing = F.zip_with(left, right, lambda a, b: sum(
        (unlike(a.bitwiseXOR(b), value).cast("int") for value in range(CHUNK)), F.lit(0)))
    chunk, value = F.floor(place / CHUNK).cast("int"), place % CHUNK
    here = F.get(left, chunk).bitwiseXOR(F.get(right, chunk))
    first = F.when(value == 0, True)
    for v in range(1, CHUNK):  # without a difference at the value left out, key 0 of the chunk fits too
        first = first.when(value == v, unlike(here, v))
    return (first & ~F.exists(F.slice(differing, 1, chunk), lambda n: n <= 1)
            & (F.aggregate(differing, F.lit(0), lambda total, n: total + n) <= VALUES - LIKELY))


def shingle_column(text: Column) -> Column:
    """Shingle sets as sorted little-endian 64-bit integers."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([s.tobytes() for part in slices(batch) for s in shingle_sets(part)],
                           pa.binary())

    return packed(text)


def shingle_list(text: Column) -> Column:
    """Shingle sets as arrays of integers."""

    @F.arrow_udf("array<long>")
    def lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [s.view(np.int64) for part in slices(batch) for s in shingle_sets(part)]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.ListArray.from_arrays(
                ends.astype(np.int32), np.concatenate([np.zeros(0, np.int64), *sets]))

    return lists(text)


def similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two shingle sets have a Jaccard similarity of ``percent`` or more."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for one, two in zip(a, b):
            one, two = (np.frombuffer(x.as_buffer(), "<u8") for x in (one, two))
            both = np.concatenate([one, two])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return linked(left, right)


def central_members(groups: DataFrame, parts: int) -> DataFrame:
    """The most central member of each part of a key's group, which is dealt into ``parts`` by a
    hash; in groups of no more members than that, every member."""
    name = F.xxhash64("node")
    part = F.when(F.col("size") > parts, F.pmod(name, F.lit(parts))).otherwise(name)
    first = F.min(F.struct((-F.col("weight")).alias("rank"), "node", "label", "n", "common",
                           "signature", "parity"))
    return groups.groupBy("key", part.alias("part")).agg(first.alias("centre")).select("key", "centre")


def partners(groups: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare: each member of a key's group with all of the group's ``centres``, as long
    as their classes differ, the ``common`` shingles, those that other documents hold too, are enough
    for a link, and the parities don't rule it out."""
    enough = ((100 + percent) * F.least("centre.common", "common")
              >= percent * (F.col("centre.n") + F.col("n")))
    differ = sum((F.bit_count(F.get("centre.parity", F.lit(i)).bitwiseXOR(F.get("parity", F.lit(i))))
                  for i in range(PARITIES // 64)), F.lit(0))
    enough &= (100 + percent) * differ <= (100 - percent) * (F.col("centre.n") + F.col("n"))
    first = meet_first(F.col("centre.signature"), F.col("signature"), F.col("place"))
    return (groups.join(centres, (groups["key"] == centres["key"])
                        & (F.col("centre.label") != F.col("label")) & enough & first)
            .select(F.least("node", "centre.node").alias("src"),
                    F.greatest("node", "centre.node").alias("dst")).distinct())


def still_open(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """The groups whose members are in several classes, with their size and the members' labels."""
    groups = groups.drop("size", "label").join(classes, "node")
    split = (groups.groupBy("key").agg(F.min("label").alias("one"), F.max("label").alias("two"),
                                       F.count("*").alias("size"))
             .where("one != two").select("key", "size"))
    return groups.join(split, "key")


def count_common(groups: DataFrame, documents: DataFrame, percent: int, folder: str) -> DataFrame:
    """The groups with the number of shingles that each member has in common with others, without
    the members that have too few of them for any link."""
    members = materialize(groups.select(F.col("node").alias("doc_id")).distinct(),
                          f"{folder}/members")
    alone = (documents.join(members, "doc_id", "left_semi")
             .select("doc_id", F.explode(shingle_list(F.col("text"))).alias("shingle"))
             .groupBy("shingle").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
             .where("node = last").groupBy("node").agg(F.count("*").alias("alone")))
    return materialize(
        groups.join(alone, "node", "left")
        .withColumn("common", F.col("n") - F.coalesce("alone", F.lit(0))).drop("alone")
        .where(100 * F.col("common") >= percent * F.col("n")), f"{folder}/common")


def join_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes after new links between their members."""
    ends = (links.join(classes.toDF("src", "one"), "src").join(classes.toDF("dst", "two"), "dst")
            .select(F.col("one").alias("src"), F.col("two").alias("dst")).distinct()).checkpoint()
    joined = connected_components(
        ends.select(F.col("src").alias("node")).union(ends.select("dst")).distinct(), ends)
    return (classes.join(joined.toDF("label", "smallest"), "label", "left")
            .select("node", F.coalesce("smallest", "label").alias("label")))


def find_groups(documents: DataFrame, percent: int = 75, document_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The class of every document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to."""
    folder = work_path(documents.sparkSession, "near-duplicates")
    documents = (documents.select(F.col(document_id).alias("doc_id"), F.col(text).alias("text"))
                 .where("doc_id is not null"))
    sketches = materialize(documents.select("doc_id", sketch(F.col("text")).alias("s"))
                           .select("doc_id", "s.*"), f"{folder}/sketches")
    # documents of equal shingle sets are one node, named by the smallest id
    nodes = materialize(sketches.where("n > 0").groupBy("n", "same")
                        .agg(F.min(F.struct("doc_id", "signature", "parity")).alias("first"))
                        .select("n", "same", F.col("first.doc_id").alias("node"), "first.signature",
                                "first.parity"), f"{folder}/nodes")
    keyed = nodes.select("node", F.posexplode(chunk_keys(F.col("signature"))).alias("place", "key"))
    size = F.count("*").over(Window.partitionBy("key"))
    groups = materialize(keyed.withColumn("size", size).where("size > 1"), f"{folder}/keys")
    weights = groups.groupBy("node").agg(F.sum("size").alias("weight"))
    groups = materialize(
        groups.select("key", "place", "node").join(weights, "node")
        .join(nodes.select("node", "n", F.col("n").alias("common"), "signature", "parity"),
              "node"),
        f"{folder}/groups")

    classes = weights.select("node", F.col("node").alias("label"))
    parts = 1
    for turn in count():
        groups = materialize(still_open(groups, classes), f"{folder}/open-{turn}")
        if turn == 1:
            groups = count_common(groups, documents, percent, folder)
        if groups.isEmpty():
            break
        centres = materialize(central_members(groups, parts), f"{folder}/centres-{turn}")
        pairs = materialize(partners(groups, centres, percent), f"{folder}/pairs-{turn}")
        found = materialize(confirm(pairs, documents, percent), f"{folder}/links-{turn}")
        if not found.isEmpty():
            classes = materialize(join_classes(classes, found), f"{folder}/classes-{turn}")
        groups = groups.join(centres.select("key", "centre.node"), ["key", "node"], "left_anti")
        parts *= GROWTH
    named = nodes.join(classes, "node", "left").select(
        "n", "same", F.coalesce("label", "node").alias("component_id"))
    return (sketches.join(named, ["n", "same"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def confirm(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``src``, ``dst`` those whose whole shingle sets are similar enough."""
    folder = work_path(pairs.sparkSession, "confirm")
    wanted = materialize(pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst"))
                         .distinct(), f"{folder}/wanted")
    sets = materialize(documents.join(wanted, "doc_id", "left_semi")
                       .select("doc_id", shingle_column(F.col("text")).alias("shingles")),
                       f"{folder}/sets")
    return (pairs.join(sets.toDF("src", "x"), "src").join(sets.toDF("dst", "y"), "dst")
            .where(similar(F.col("x"), F.col("y"), percent)).select("src", "dst"))


def keep_one(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The documents, in all their columns, without those linked to one of a smaller id."""
    copies = find_groups(documents, percent).where("doc_id != component_id")
    copies = materialize(copies.select(F.col("doc_id").alias("copy")),
                         work_path(documents.sparkSession, "copies"))
    return documents.join(copies, documents["doc_id"] == copies["copy"], "left_anti")
