"""Named jobs over a data folder: each applies one operator to its whole table.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables on the
way keep them in the session's shared checkpoint folder.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm import (byte_bpe, chat, contamination, host_reputation, importance_sampling,
                             language, license_notices, near_duplicates, quality, repeated_lines,
                             token_files, top_k)
from sheetwright.llm.arrow_text import bound_batches
from sheetwright.llm.host_reputation import ALLOW, BLOCK, Rule
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize
from sheetwright.sources.tables import read_table


# Site rules, which outrank what a host's reputation says.
SITE_RULES = (Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"),
              Rule(BLOCK, "example.org", "/en/1"), Rule(ALLOW, "com", "/fr/"),
              Rule(BLOCK, "com", "/de/"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which is ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, write them as packed token files, and check them by reading them
    back: a row for each document with its place, length and checksum in the files."""
    bound_batches(spark)
    vocabulary = byte_bpe.vocabulary_from_json(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = work_path(spark, "token-files")
    written = token_files.write_token_files(
        documents, byte_bpe.encode(F.col("text"), vocabulary), folder,
        byte_bpe.vocabulary_size(vocabulary), end_id=0)
    manifest = materialize(written, f"{folder}-manifest")
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token ids and decode the ids again; returns both as digests."""
    bound_batches(spark)
    vocabulary = byte_bpe.vocabulary_from_ranks(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = (read_table(spark, data_dir, "documents")
               .select("doc_id", byte_bpe.encode(F.col("text"), vocabulary).alias("ids")))
    return encoded.select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_bytes(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def _remainder(divisor: int):
    """A stable way to set rows aside: the checksum of their id, divided."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    bound_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    model = language.fit(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    "found.score"))


def score_quality(spark: SparkSession, data_dir: str, keep_from: float = 0.3) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    bound_batches(spark)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    held_out = _remainder(5) == 0
    model = quality.fit(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"),
                             quality.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= keep_from).cast("int")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contamination.find_contained(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return host_reputation.judge(read_table(spark, data_dir, "pages"), SITE_RULES)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format flat conversations and describe what a reader finds in the formatted text: the
    turns, and the text that training learns from, as counts and digests."""
    chats = chat.format_chats(chat.link_turns(turns))
    read = chats.select(F.col("tree").alias("conv_id"),
                        chat.read_turns(F.col("formatted")).alias("turns"),
                        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(every, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to and whether it is the one
    that stays."""
    bound_batches(spark)
    groups = near_duplicates.find_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def find_top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one, out of all."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k.search(vectors, vectors.where("vec_id % 50 = 0"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of every document, by label, with the words where known phrases
    stand."""
    bound_batches(spark)
    found = (read_table(spark, data_dir, "documents")
             .select("doc_id", license_notices.scan(F.col("text")).alias("found"))
             .select("doc_id", "found.*"))
    base, fuzzy = F.col("places.label"), F.col("spans.label")
    likeness = F.when(F.size("places") > 0, 1.0).otherwise(
        F.coalesce(F.array_max("spans.likeness"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, fuzzy)), ",").alias("labels"),
        likeness.alias("score"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents repeat: how many lines it had
    and lost, and a digest of what is left."""
    bound_batches(spark)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = repeated_lines.drop_repeated(documents)
    whole = F.coalesce("document.text", F.lit(""))
    return left.select(
        "document.doc_id",
        (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by how much it reads like the benchmark, and draw a quarter."""
    bound_batches(spark)
    return importance_sampling.resample(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))
