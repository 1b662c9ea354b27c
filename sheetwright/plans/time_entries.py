"""Days worked that were typed in by hand, posted as payroll records.

An entry belongs to a source record of the same birth date and the same words in the name, whatever
their case, order and spacing. If there is none, one word may have one character too many, too few or
wrong. Such names are found by deletion: two words that differ by one character have a form in common
once each is also written without any one of its characters. So near names meet in an equi-join on
those forms, and only they are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.layouts import EMP_TYPES
from sheetwright.plans.staff import AS_OF, conform, employment_end

FOUND = ("record_id", "first_name", "last_name", "emp_start")


def name_words(*names: str) -> Column:
    """The words of a name in lower case, sorted; blanks of any kind, commas and full stops part them."""
    words = F.split(F.lower(F.concat_ws(" ", *names)), r"[\s\x{A0}\x{2007}\x{202F},.]+")
    return F.array_sort(F.filter(words, lambda word: word != ""))


def near_forms(people: DataFrame) -> DataFrame:
    """A row for each form of each word of ``words``: the ``word``, the other words as ``rest``, and
    the ``form``, which is the word itself or lacks one of its characters."""
    words = people.select("*", F.posexplode("words").alias("place", "word"))
    others = F.filter("words", lambda _, at: at != F.col("place"))
    forms = F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda cut: F.when(
        cut == 0, F.col("word")).otherwise(F.concat(
            F.substring("word", F.lit(1), cut - 1), F.substring("word", cut + 1, F.char_length("word")))))
    return (words.withColumn("rest", F.array_join(others, " "))
            .withColumn("form", F.explode(F.array_distinct(forms))).drop("place", "words"))


def find_candidates(entries: DataFrame, people: DataFrame) -> DataFrame:
    """``entry_id`` with the ``record_id`` of each source record that it may belong to."""
    asked = entries.where("dob is not null").select("entry_id", "dob", name_words(
        "first_name", "last_name").alias("words"))
    known = people.where("dob is not null").select("record_id", "dob", name_words(
        "first_name", "last_name").alias("words"))
    same = asked.join(known, ["dob", "words"]).select("entry_id", "record_id")
    left = near_forms(asked.join(same, "entry_id", "left_anti")).withColumnRenamed("word", "typed")
    near = (left.join(near_forms(known), ["dob", "rest", "form"])
            .where(F.levenshtein("typed", "word") == 1).select("entry_id", "record_id").distinct())
    return same.unionByName(near)


def post_time_entries(entries: DataFrame, staff: DataFrame, allowed: Sequence[str] = EMP_TYPES,
                      as_of: str = AS_OF) -> DataFrame:
    """Every entry with its ``status``: ``posted``, or why it isn't. Posted and repeated ones have the
    names and first day employed of their source record."""
    people = conform(staff).dropDuplicates(["record_id"]).withColumn(
        "emp_end", F.when(F.col("emp_start").isNotNull(),
                          employment_end(F.col("emp_start"), F.col("days_employed"), as_of)))
    days = find_candidates(entries, people).join(entries.select("entry_id", "date"), "entry_id").join(
        people.select(*FOUND, "emp_end"), "record_id")
    employed = F.coalesce(F.col("date").between(F.col("emp_start"), F.col("emp_end")), F.lit(False))
    found = days.groupBy("entry_id").agg(F.count_if(employed).alias("employed"),
                                         F.min(F.when(employed, F.struct(*FOUND))).alias("found"))
    valid = F.col("date").isNotNull() & F.coalesce(F.col("emp_type").isin(*allowed), F.lit(False))
    judged = entries.join(found, "entry_id", "left").withColumn(
        "status", F.when(~valid, "invalid").when(F.col("employed").isNull(), "unknown")
        .when(F.col("employed") == 0, "not_employed").when(F.col("employed") > 1, "ambiguous")
        .otherwise("posted"))
    posted = F.when(F.col("status") == "posted", F.col("found"))
    # entries that aren't posted share no day with others: each is numbered by itself
    alone = F.when(F.col("status") != "posted", F.col("entry_id"))
    place = F.row_number().over(Window.partitionBy("found.record_id", "date", alone).orderBy("entry_id"))
    return (judged.withColumn("found", posted).withColumn("place", place)
            .select("entry_id", F.when((F.col("status") == "posted") & (F.col("place") > 1), "repeated")
                    .otherwise(F.col("status")).alias("status"), "found.record_id", "found.first_name",
                    "found.last_name", "dob", "found.emp_start", "date", "emp_type", "hourly_rate",
                    "position"))
