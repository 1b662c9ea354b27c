"""Repeated lines, shared beginnings and resampling against plain versions."""

import random

import pytest

from sheetwright.llm import importance_sampling, jobs, prefix_trie, repeated_lines
from tests.llm import brute_force


@pytest.fixture(scope="module")
def corpus(spark, scratch):
    """A data folder with made-up documents: many share lines, some are odd."""
    draw = random.Random(5)
    menu = [f"Home | About us | Page {n} of this site" for n in range(6)]
    documents = []
    for doc_id in range(-3, 120):
        lines = [" ".join(draw.choices(["red", "Green", "blue", "Straße", "x1"], k=draw.randint(0, 12)))
                 for _ in range(draw.randint(1, 6))]
        lines += draw.sample(menu, draw.randint(0, 3))
        if doc_id % 3:
            lines += ["\tOne line that MOST documents hold \r", "one line that most documents hold"]
        draw.shuffle(lines)
        documents.append((doc_id, "\n".join(lines)))
    documents += [(500, None), (501, ""), (502, "\n\n"), (503, "long " * 40_000),
                  (504, "twenty code points é"), (505, "twenty code points é"),
                  (506, "twenty code points é"), (507, "nineteen characters"),
                  (508, "nineteen characters"), (509, "nineteen characters")]
    benchmark = [(1, "red blue x1 green red blue"), (2, None), (3, "Straße Straße")]
    folder = f"{scratch}/corpus-samples"
    for name, rows, schema in (
            ("documents", documents, "doc_id long, text string"),
            ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, documents, benchmark


@pytest.mark.parametrize("partitions", [1, 40])
def test_repeated_lines_go_from_all_documents_but_the_last(spark, corpus, partitions):
    folder, documents, _ = corpus
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # a common line then fills many
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = jobs.drop_repeated_lines(spark, folder)
        assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
        assert sorted(map(tuple, found.collect())) == brute_force.without_repeated_lines(documents)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repeated_rows_are_one_holder_and_rows_without_id_lose_nothing(spark):
    line = "a line of more than twenty characters"
    rows = [(1, line, "a"), (1, line, "b"), (2, f"{line}\nown", "c"), (None, line, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_dropped string")
    left = repeated_lines.drop_repeated(documents).collect()
    assert {row["document"]["n_dropped"]: row["text"] for row in left} == {
        "a": line, "b": line, "c": f"{line}\nown", "d": line}
    left = repeated_lines.drop_repeated(documents, holders=2).collect()
    assert {row["document"]["n_dropped"]: row["text"] for row in left} == {
        "a": "", "b": "", "c": f"{line}\nown", "d": line}
    assert repeated_lines.drop_repeated(documents.limit(0)).count() == 0


def test_documents_are_drawn_by_likeness_to_the_target(spark, corpus):
    folder, documents, benchmark = corpus
    found = jobs.draw_like_benchmark(spark, folder)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = brute_force.drawn_documents(documents, [text for _, text in benchmark])
    assert sorted(map(tuple, found.collect())) == want
    assert any(row[4] for row in want)


def test_resampling_takes_empty_tables_and_null_ids(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    rows = importance_sampling.resample(documents, documents.limit(0)).collect()
    assert [row["n_features"] for row in sorted(rows, key=lambda r: r["n_features"])] == [0, 0, 3]
    assert importance_sampling.resample(documents.limit(0), documents).count() == 0


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]


def test_trie_of_conversations(spark):
    # made-up turns; ids lie in several shards
    draw = random.Random(3)
    conversations = {conv_id: [(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", ""]))
                               for _ in range(draw.randint(0, 5))]
                     for conv_id in [*range(-2, 60), *range(1020, 1060), 5000, 10**12]}
    turns = spark.createDataFrame(
        [(conv_id, place, role or None, text or None, "x") for conv_id, turns in conversations.items()
         for place, (role, text) in enumerate(turns)] + [(None, 1, "user", "b", "x")],
        "conv_id long, turn int, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.build_trie(turns, ids).select(*COLUMNS).collect()
    assert (sorted(map(tuple, found), key=lambda row: (row[1], row[0]))
            == brute_force.trie_nodes(conversations))
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0


def test_trie_of_very_long_conversations(spark):
    turns = spark.range(2400).selectExpr(
        "if(id < 1500, 1, 2000) as conv_id", "id % 1500 as turn", "'user' as role", "'ab' as text")
    nodes = {row["depth"]: row for row in prefix_trie.build_trie(turns).collect()}
    assert len(nodes) == 1501
    assert nodes[0]["saved_tokens"] == 1800 and nodes[0]["n_leaves"] == 1
    assert nodes[899]["saved_tokens"] == 4 and nodes[901]["saved_tokens"] == 0
