"""The text operators against plain Python, on small rows with odd ones among them."""

import base64
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sheetwright.llm import (byte_bpe, contamination, language, license_notices, near_duplicates,
                             quality, token_files)
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

ODD = [None, "", " ", "a", "  two  spaces ", "tab\tand\nline \n", "naïve 漢字🙂 it's", "x" * 3000,
       "one two three four", "\x00\x1c\x85 ?", "=" * 70, "A b " * 500]


@pytest.fixture(scope="module")
def odd(spark):
    """Texts with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, text, "extra") for i, text in enumerate(ODD + ODD)],
                                 "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def expected(ranks_file):
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    coding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={})
    return [coding.encode_ordinary(text or "") for text in ODD + ODD]


def test_encoding_decoding_and_offsets(odd, ranks_file, expected):
    vocabulary = byte_bpe.vocabulary_from_ranks(ranks_file)
    rows = (odd.withColumn("ids", byte_bpe.encode(F.col("text"), vocabulary))
            .select("text", "ids", byte_bpe.decode(F.col("ids"), vocabulary).alias("back"),
                    byte_bpe.token_offsets(F.col("ids"), vocabulary).alias("starts")).collect())
    for row, ids in zip(rows, expected):
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["back"] == (row["text"] or "")
        assert len(row["starts"]) == len(ids) and row["starts"] == sorted(row["starts"])


def test_encoder_keeps_no_more_words_than_asked(ranks_file):
    vocabulary = byte_bpe.vocabulary_from_ranks(ranks_file)
    few, many = byte_bpe.Encoder(vocabulary, kept_words=3), byte_bpe.Encoder(vocabulary)
    for text in ("one two three four five", "two two six", "one  seven, eight"):
        assert few.encode(text) == many.encode(text)
        assert len(few.words) <= 3
    assert len(many.words) > 3


def test_token_files_round_trip(spark, odd, ranks_file, expected):
    vocabulary = byte_bpe.vocabulary_from_ranks(ranks_file)
    folder = work_path(spark, "token-files")
    manifest = materialize(token_files.write_token_files(
        odd, byte_bpe.encode(F.col("text"), vocabulary), folder, 50_257, end_id=0),
        f"{folder}-manifest")
    rows = token_files.read_token_files(manifest).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row["start"], row["n_tokens"]) == (start, len(ids) + 1)
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 0]
        start += len(ids) + 1
    empty = token_files.write_token_files(odd.limit(0), F.lit(b""), folder, 50_257, end_id=0)
    assert empty.count() == 0


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packing_any_width(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 4096, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == 4096 * bits // 8
    assert (token_files.unpack(packed, bits) == ids).all()


def test_language_of_odd_texts(spark, odd):
    labelled = spark.createDataFrame(
        [(f"the cat and the dog of house {i}", "en") for i in range(20)]
        + [(f"der hund und die katze im haus {i}", "de") for i in range(20)] + [(None, "de")],
        "text string, lang string")
    model = language.fit(labelled)
    found = [row[0] for row in odd.select(language.identify(F.col("text"), model)).collect()]
    for text, row in zip(ODD + ODD, found):
        assert (row["language"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= row["score"] <= 1
    german = spark.createDataFrame([("die katze und der hund",)], "text string")
    assert german.select(language.identify(F.col("text"), model)["language"]).first()[0] == "de"
    none = language.fit(labelled.limit(0))
    assert german.select(language.identify(F.col("text"), none)["language"]).first()[0] == "und"


def test_quality_learns_noise_and_scores_odd_texts(spark, odd):
    # made up for the test: clean and noisy sentences
    rows = [(f"a quiet sentence about day {i} and night", 1) for i in range(60)]
    rows += [(f"a&&& noisy%%% sentence### about{i} day*** and&&& night$$$", 0) for i in range(60)]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)] + [(None, "x")],
                                      "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)]
                                   + [(None, 1), (999, 0), (0, None)], "doc_id long, quality int")
    model = quality.fit(documents, labels)
    tried = spark.createDataFrame([("some other sentence about things",),
                                   ("some%%% other&&& sentence### about*** things",)], "text string")
    good, bad = (row[0] for row in tried.select(quality.score(F.col("text"), model)).collect())
    assert good > 0.5 > bad
    scores = [row[0] for row in odd.select(quality.score(F.col("text"), model)).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[:len(ODD)] == scores[len(ODD):]


def test_license_notices(spark, odd):
    text = "Ünder the  GNU\nGeneral-Public license. And the GNU Genral Publik License, or CC-BY."
    rows = spark.createDataFrame([(text,), ("commit licenses, an IT license, a bit license",)],
                                 "text string")
    found, other = (row[0] for row in rows.select(license_notices.scan(F.col("text"))).collect())
    assert found["n_words"] == 15
    assert [(p["label"], p["word"]) for p in found["places"]] == [("gpl", 2), ("cc-by", 13)]
    spans = {(text[s["start"]:s["end"]], s["errors"]) for s in found["spans"]}
    assert spans == {("GNU\nGeneral-Public license", 0), ("GNU Genral Publik License", 2)}
    assert not other["places"] and not other["spans"]
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    counts = [row[0]["n_words"] for row in
              odd.select(license_notices.scan(F.col("text"))).collect()]
    assert counts == [len(words.findall((text or "").lower())) for text in ODD + ODD]


def _sets(texts):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        out.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def test_near_duplicates_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = [f"w{k}" for k in range(60)]
    texts = [None, "", " ", "one two", "one two", "one two three"]
    for _ in range(60):  # copies of one text with more or fewer changed words
        words = list(base)
        for at in draw.integers(0, 60, draw.integers(0, 4)):
            words[at] = f"x{draw.integers(1000)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"v{draw.integers(5000)}" for _ in range(40)) for _ in range(30)]
    sets = _sets(texts)
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.withColumn("label", F.lit("extra"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
             for r in near_duplicates.find_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicates.find_groups(docs.limit(0)).count() == 0
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_near_duplicates_far_from_the_centre_of_a_large_group(spark):
    passage = " ".join(f"w{k}" for k in range(304))  # of 300 shingles
    rests = [53 + i % 45 for i in range(200)]
    rests[120], rests[160] = 50, 49  # only these two are short enough for 300 of 399 shingles
    docs = spark.createDataFrame(
        [(i, " ".join([passage, *(f"own{i}x{k}" for k in range(rest))]))
         for i, rest in enumerate(rests)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.find_groups(docs).collect()}
    assert found == {i: 120 if i == 160 else i for i in range(200)}


def test_contained_items(spark):
    item = " ".join(f"i{k}" for k in range(20))
    filler = " ".join(f"f{k}" for k in range(3000))
    changed = item.replace("i10", "other")  # five of sixteen shingles gone
    docs = spark.createDataFrame(
        [(1, f"{filler} {item.upper()} {filler}"), (2, filler), (3, None), (4, ""),
         (5, f"{filler} {changed}"), (6, item.replace("i18", "other")), (None, item)],
        "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = contamination.find_contained(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (6, 7), (None, 7)}
    assert {r["doc_id"] for r in contamination.remove_contained(docs, items).collect()} == {2, 3, 4, 5}
    assert contamination.find_contained(docs, items.limit(0)).count() == 0
    short = spark.createDataFrame([(1, "F7, f8!"), (2, "f9"), (3, "f8 f7"), (4, "i1 i2 i3 i4")],
                                  "item_id long, text string")
    found = contamination.find_contained(docs, short).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {
        (1, 1), (1, 2), (2, 1), (2, 2), (5, 1), (5, 2), (1, 4), (5, 4), (6, 4), (None, 4)}


def test_digests_are_of_whole_texts(spark, ranks_file):
    vocabulary = byte_bpe.vocabulary_from_ranks(ranks_file)
    text = "word " * 200_000
    long = spark.createDataFrame([(text,)], "text string")
    found = long.select(F.sha2(byte_bpe.decode_bytes(
        byte_bpe.encode(F.col("text"), vocabulary), vocabulary), 256)).first()[0]
    assert found == hashlib.sha256(text.encode()).hexdigest()
