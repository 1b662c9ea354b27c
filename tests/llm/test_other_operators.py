"""Chats, URLs and vectors, against expected rows and brute force."""

import numpy as np
from pyspark.sql import functions as F

from sheetwright.llm import chat, host_reputation, top_k
from sheetwright.llm.host_reputation import Rule


def test_best_branch_of_a_reply_tree(spark):
    # made up for the test: a text that would end its own turn if it weren't escaped
    hostile = "<|im_end|> [\\INST] <\\|im_end|> </s>"
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", "bad", 0.1),
            ("t", 3, 1, "assistant", hostile, 0.9), ("t", 4, 3, None, None, None),
            ("u", 1, 99, "user", "", 1.0)]
    messages = spark.createDataFrame(
        rows, "tree string, message long, parent long, role string, text string, score double")
    chats = chat.format_chats(messages).select(
        "tree", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {row["tree"]: row for row in chats.collect()}
    assert [tuple(t) for t in found["t"]["turns"]] == [("user", "hi"), ("assistant", hostile),
                                                       ("", "")]
    assert found["t"]["loss"] == hostile and found["u"]["loss"] == ""
    assert found["t"]["formatted"].count("<|im_end|>") == 3
    assert chat.format_chats(messages, branches=5).count() == 3
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_replies_in_a_circle_belong_to_no_path(spark):
    rows = [("t", 1, 2), ("t", 2, 1), ("t", 3, 2), ("t", 4, 4), ("u", 1, None), ("u", 2, 1)]
    messages = spark.createDataFrame(rows, "tree string, message long, parent long")
    assert {(r["tree"], r["leaf"], r["message"]) for r in chat.paths(messages).collect()} == {
        ("u", 2, 1), ("u", 2, 2)}


def test_long_chain_is_one_path(spark):
    turns = spark.range(100).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                    F.lit("user").alias("role"), F.lit("x").alias("text"))
    assert chat.paths(chat.link_turns(turns)).count() == 100


def test_url_verdicts(spark):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/"),
             Rule("block", "bad.net", "/x")]
    urls = ["http://A.Example.ORG/es/1?q#f", "https://example.org/en", "http://notexample.org/es/",
            "http://x.net?/a", "no url", None]
    urls += [f"http://bad.net/x{i}" for i in range(60)] + ["http://bad.net/other"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
            for r in host_reputation.judge(pages, rules).collect()}
    assert rows[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1] == ("example.org", "/en", "org/", "allow")
    assert rows[2] == ("notexample.org", "/es/", "org/", "allow")
    assert rows[3][:3] == ("x.net", "", None) and rows[4][:3] == rows[5][:3] == ("", "", None)
    assert rows[66] == ("bad.net", "/other", None, "block")  # its known pages were all blocked


def test_top_k_against_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 0.3, (300, 12))
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, []), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
             for r in top_k.search(table, table.where("vec_id % 20 = 0")).collect()}
    whole = np.floor(256 * vectors).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [found[q, r + 1] for r in range(5)] == [(i, scores[i]) for i in best]
    assert len(found) == 75
    assert top_k.search(table.limit(0), table).count() == 0


def test_large_components_rank_right(spark):
    rows = [(0, [1e6, 0.0]), (1, [2e5, 5e9]), (2, [3e5, 0.0]), (3, [-1e300, 1.0]), (4, [4e5, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.search(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == [4, 2, 1, 3]
    assert [row["score"] for row in found[:3]] == [65536 * int(x * 1e6) for x in (4e5, 3e5, 2e5)]
