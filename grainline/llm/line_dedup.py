"""Removal of lines that repeat an earlier line, give or take one word.

Lines are compared word by word. Two lines are within one edit (a word
changed, added or left out) exactly when they become equal with a word left
out at some place of one and the same place left out, or gaping, in the other.
So each line gives a hashed key for every place with its word left out, and
for every place as a gap, and lines that share a key are near copies: all of
them follow the earliest, and no pairs are formed within a group.

Only lines that share one half of their words with another line can have a
partner, so only those are spelled out into keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.text import let, words_of
from grainline.operators.joins import bounded_broadcast
from grainline.session import workspace

# Lines of which so few remain to be looked up are sent to every task; more are joined by shuffle.
BROADCAST_LINES = 500_000


def _contents(docs: DataFrame) -> DataFrame:
    """One row per line, with its place; words stand apart by single blanks."""
    blank_runs = r"[\x09\x0B-\x0D][\x20\x09\x0B-\x0D]*|\x20[\x20\x09\x0B-\x0D]+"
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.regexp_replace("text", blank_runs, " ").alias("text"))
    lines = hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return lines.withColumn("content", F.trim("content"))


def _halves(line: Column, count: Column) -> Column:
    """Hashes of the line's first and last words, in the lengths that a near copy may share."""
    keys = []
    for half in (F.floor(count / 2), F.floor((count - 1) / 2)):
        half = half.cast("int")
        keys.append(F.xxhash64(F.lit("first"), half, F.call_function("substring_index", line, F.lit(" "), half)))
        keys.append(F.xxhash64(F.lit("last"), half, F.call_function("substring_index", line, F.lit(" "), -half)))
    return F.array_distinct(F.array(*keys))


def _place() -> Column:
    """Where a line stands; documents come in order of ``doc_id``, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "line")


def _keys_with_gaps(lines: DataFrame) -> DataFrame:
    """``(key, number)`` for each line and each of its places, left out or gaping.

    A key combines a hash of every other word and its position, by exclusive
    or, so running totals give all keys of a line in one pass.
    """
    total = lambda shift: F.aggregate(
        F.transform("words", lambda word, i: F.xxhash64(word, i - shift)), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)
    )
    # The totals come before the explosion: beside it they would be computed for every word.
    totals = lines.select("number", "words", F.size("words").alias("n"), total(0).alias("whole"), total(1).alias("moved"))
    exploded = totals.select("number", "n", "whole", "moved", F.posexplode("words").alias("i", "word")).select(
        "number", "n", "whole", "moved", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("back")
    )
    so_far = "over (partition by number order by i rows between unbounded preceding and current row)"
    keys = exploded.select(
        "number", "n", "i", "whole", F.expr(f"bit_xor(here) {so_far} ^ here ^ moved ^ bit_xor(back) {so_far}").alias("rest")
    )
    left_out = F.xxhash64("rest", "i", F.col("n") - 1)
    gap = F.xxhash64("whole", "i", "n")
    after_last = F.when(F.col("i") == F.col("n") - 1, F.xxhash64("whole", F.col("i") + 1, "n"))
    return keys.select("number", F.explode(F.array_compact(F.array(left_out, gap, after_last))).alias("key"))


def _within_one_word(one: Column, other: Column) -> Column:
    """Whether two arrays are equal but for one word changed, added or left out."""
    def rest_equal(same: Column) -> Column:
        tail = lambda words, start: F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
        longer = lambda a, b: (F.size(a) >= F.size(b)).cast("int")
        return tail(one, same + longer(one, other)) == tail(other, same + longer(other, one))

    matches = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    first_difference = F.coalesce(F.nullif(F.array_position(matches, False), F.lit(0)), F.size(matches).cast("long") + 1)
    return (F.abs(F.size(one) - F.size(other)) <= 1) & let(first_difference.cast("int"), rest_equal)


def _near_copies(spark: SparkSession, docs: DataFrame, distinct: DataFrame, path: str) -> DataFrame:
    """The first places of distinct lines that are one edit from an earlier line."""
    halves = distinct.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    halves.join(shared, "half", "left_semi").select("place").distinct().write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates").select("place.*")
    wanted = bounded_broadcast(candidates.select(*[F.col(c).alias(f"wanted_{c}") for c in candidates.columns]), BROADCAST_LINES)
    same = [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in ("doc_id", "text_hash", "line")]
    found = _contents(docs).join(wanted, same[0] & same[1] & same[2], "left_semi").select(_place().alias("place"), "content")
    spelled = found.dropDuplicates(["place"]).withColumn("words", F.transform(words_of(F.col("content")), lambda word: F.xxhash64(word)))
    # Sorted over all tasks, lines get numbers in the order of their places.
    numbered = spelled.repartitionByRange("place").sortWithinPartitions("place")
    numbered.select(F.monotonically_increasing_id().alias("number"), "place", "words").write.parquet(f"{path}/spelled")
    lines = spark.read.parquet(f"{path}/spelled")

    keys = _keys_with_gaps(lines)
    groups = keys.groupBy("key").agg(F.min("number").alias("earliest"), F.max("number").alias("latest"))
    groups = groups.where("earliest < latest").select("key", "earliest")
    pairs = keys.join(groups, "key").where("earliest < number").groupBy("number").agg(F.min("earliest").alias("earliest"))
    earlier = lines.select(F.col("number").alias("earliest"), F.col("words").alias("earlier_words"))
    return pairs.join(lines, "number").join(earlier, "earliest").where(_within_one_word(F.col("words"), F.col("earlier_words"))).select("place")


def repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``(doc_id, text_hash, repeated)``: the lines (from 0) that each document repeats from earlier ones.

    A line repeats when an earlier line has the same words or is one word
    edit away, whether or not that line itself repeats another. Lines stand in
    order of ``doc_id`` and place in the text. Lines of fewer than
    ``min_words`` words repeat only with the same words: one word of so few is
    a fifth or more. Blank lines never repeat.
    Only documents with repeated lines are listed, by ``doc_id`` and the hash
    of their text; rows that are equal in both are one document. Null and
    empty texts have no lines.
    """
    path = workspace(spark, "line-dedup")
    line = F.col("content")
    counted = _contents(docs).withColumn("count", F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
    halves = F.when(F.col("count") >= min_words, _halves(line, F.col("count")))  # short lines have no near copies
    counted.where(line != "").select(
        "doc_id", "text_hash", "line", F.xxhash64(line).alias("print"), F.xxhash64(F.lit(1), line).alias("print2"), halves.alias("halves")
    ).write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    lines.groupBy("print", "print2").agg(
        F.min(_place()).alias("place"), F.max(_place()).alias("last"), F.first("halves").alias("halves")
    ).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    near = _near_copies(spark, docs, distinct, path).withColumn("near", F.lit(True))
    decided = (
        distinct.join(near, "place", "left")
        .where("near or place <> last")
        .select("print", "print2", F.when(F.col("near").isNull(), F.col("place")).alias("kept"))
    )
    repeated = lines.join(decided, ["print", "print2"]).where(~_place().eqNullSafe(F.col("kept")))
    return repeated.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("repeated"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = 5, least_left: float = 0.0) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones; every row and all columns stay.

    See :func:`repeated_lines`. A text that keeps less than ``least_left`` of
    its characters becomes empty: what is left of a near copy are the few
    lines that were changed in it, and those are scraps without the others. A
    null text stays null. A column ``n_chars`` is brought up to date.
    """
    found = repeated_lines(spark, docs, min_words)
    rows, text = docs.select(F.struct("*").alias("row")), F.col("row.text")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_hash"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("repeated", i)), "\n")
    enough = let(kept, lambda left: F.when(F.length(left) >= least_left * F.length(text), left).otherwise(""))
    changed = {"text": F.when(F.col("repeated").isNull(), text).otherwise(enough)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(F.col("new_text")).cast(docs.schema["n_chars"].dataType)
    joined = rows.join(found, same, "left").withColumn("new_text", changed["text"])
    changed["text"] = F.col("new_text")
    return joined.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])
