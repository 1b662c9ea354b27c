"""From raw documents to tokens: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept, and the data folder. All
but the last return documents in the same columns. ``run`` writes every stage as a table in the
shared checkpoint folder and reads it again, so that a lost executor costs no more than the stage
at hand.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm import byte_bpe, contamination, language, near_duplicates, quality
from sheetwright.llm.arrow_text import bound_batches
from sheetwright.llm.jobs import tokenizer_file
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize
from sheetwright.sources.tables import read_table

KEEP_LANGUAGE = 0.65  # two languages that are equally likely have 0.5 each
KEEP_QUALITY = 0.3
KEPT_WORDS = 100_000  # executors still hold memory of the stages before, so the encoder keeps few words


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told: those without letters or text, and those
    for which no known language has a score of ``KEEP_LANGUAGE``. If no document names its language,
    none is known, and all documents with letters stay."""
    bound_batches(spark)
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(F.col("text"), model)["score"] >= KEEP_LANGUAGE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are improbable to be of good quality."""
    bound_batches(spark)
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= KEEP_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    bound_batches(spark)
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark."""
    return contamination.remove_contained(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, little-endian unsigned 32-bit integers, and their number."""
    bound_batches(spark)
    vocabulary = byte_bpe.vocabulary_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return (docs.select("doc_id", byte_bpe.encode(F.col("text"), vocabulary, KEPT_WORDS).alias("ids"))
            .withColumn("n_tokens", F.expr("length(ids) div 4")))


STAGES = [
    ("language", drop_unknown_languages),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/stage-{place}")
    return docs
