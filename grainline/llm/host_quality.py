"""Quality rules judged by host.

A rule's failures are counted over each host's documents. A host with few
documents says little by itself, so its rate is drawn towards the rate that
hosts have in general: a beta distribution fitted to all hosts. A host where a
rule fails for most documents is rejected with all it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.text import let, words_of
from grainline.session import workspace

WINDOW_WORDS = 5
SYMBOLS_PATTERN = r"[#*$%&|<>]"
# Rules over the columns of :func:`measures`; each is true for a failing document.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
BASE_RULES = ("too_short", "repetitive")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of words found twice or more in the text."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS))))

    def covered(found: Column) -> Column:
        in_order = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, k, row: F.coalesce(F.get(rows, k)["h"] == row["h"], F.lit(False))
        repeated = let(
            in_order,
            lambda rows: F.filter(
                F.transform(rows, lambda row, k: F.when(same(rows, k - 1, row) | same(rows, k + 1, row), row["i"])),
                lambda i: i.isNotNull(),
            ),
        )
        reach = lambda at: F.transform(
            at, lambda i, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(let(F.array_sort(repeated), reach), F.lit(0), lambda total, n: total + n)

    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and what the rules look at; a null text has no words and no lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.select("doc_id", "source", text.alias("text"), words_of(F.col("text")).alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    return parts.select("doc_id", "source", *[count.cast("long").alias(name) for name, count in counts.items()])


def host_rates(measured: DataFrame) -> DataFrame:
    """``source, documents`` and each rule's failure rate, drawn towards that of all hosts."""
    failed = {rule: F.avg(F.expr(condition).cast("double")).alias(rule) for rule, condition in RULES.items()}
    hosts = measured.groupBy("source").agg(F.count("*").alias("documents"), *failed.values())
    spread = hosts.agg(
        F.avg(1 / F.col("documents")).alias("chance"),
        *[F.avg(rule).alias(f"mean_{rule}") for rule in RULES],
        *[F.var_pop(rule).alias(f"var_{rule}") for rule in RULES],
    ).first()
    rates = []
    for rule in RULES:
        mean, variance = spread[f"mean_{rule}"] or 0.0, spread[f"var_{rule}"] or 0.0
        between = variance - mean * (1 - mean) * (spread["chance"] or 0.0)  # what small hosts vary by chance
        strength = mean * (1 - mean) / between - 1 if between > 0 else 1000.0
        strength = min(max(strength, 1.0), 1000.0)
        rates.append(((F.col(rule) * F.col("documents") + mean * strength) / (F.col("documents") + strength)).alias(rule))
    return hosts.select("source", "documents", *rates)


def judge_by_host(spark: SparkSession, docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Each row's measures with ``base_failed``, ``host_rejected`` and ``kept``.

    A document fails by itself if it is too short or repeats itself; every
    other document shares its host's verdict: rejected when the rate of any
    rule is above ``max_rate``. Documents without a source count as one host.
    Repeated rows count each for itself.
    """
    path = f"{workspace(spark, 'host-quality')}/measures"
    measures(docs).write.parquet(path)
    measured = spark.read.parquet(path)
    rejected = host_rates(measured).select(
        F.col("source").alias("host"), (F.greatest(*RULES) > max_rate).alias("host_rejected")
    )
    base_failed = F.expr(" or ".join(f"({RULES[rule]})" for rule in BASE_RULES))
    return (
        measured.join(rejected, F.col("source").eqNullSafe(F.col("host")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop("host")
    )
