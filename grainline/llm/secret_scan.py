"""Secrets in text, told from look-alikes by a random forest.

Long strings of mixed characters are candidates: keys and passwords, but also
checksums, paths and identifiers. So is whatever follows a word like
"password", or is assigned to a name with such a word in it. A forest trained on labelled findings judges
each by its length, how its characters alternate, how much of it is made of
ordinary words, whether it looks like a path, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainline.llm.text import let, words_of
from grainline.session import workspace

SECRET_WORDS = "token secret password passwd pwd key apikey api_key auth bearer credential credentials login".split()
HARMLESS_WORDS = "commit revision sha sha1 sha256 md5 checksum hash digest uuid guid id version file path see example build".split()
WORDS_BEFORE = 3
NEAR_CHARS = 60  # how much of a neighbouring word is looked at; text without blanks is one word

_NAME = rf"(?i:{'|'.join(SECRET_WORDS)})[\w-]{{0,20}}"
_ASSIGNS = r"[\"'\])]{0,2}(?::=|=>|={1,3}|:)"
# What is assigned to a secret name, up to its closing quote or the next separator.
_VALUE = rf"(?<=[=:>\"'`(])(?<={_NAME}{_ASSIGNS}[\"'`(]{{0,2}})(?:(?<=[\"'`])[^\"'`]+|[^\s\"'`,;&<>(){{}}\[\]=:][^\s\"'`,;&<>(){{}}\[\]]*)"
# A run goes on over equals signs, but not into the value of a secret name.
_RUN = rf"(?=[A-Za-z0-9+/_=.~-]{{12}})[A-Za-z0-9+/_.~-]*+(?:=++(?<!{_NAME}={{1,3}})[A-Za-z0-9+/_.~-]*+){{0,50}}+(?<=[A-Za-z0-9+/_=.~-])"
CANDIDATE_PATTERN = f"{_VALUE}|{_RUN}"
# Stands for the secret word before a value that is a word of its own.
_GIVEN = "secret:"
FEATURES = [
    "length", "alternations", "digit_share", "upper_share", "hex_only",
    "word_share", "path_like", "assigned", "secret_words", "harmless_words",
]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, word, part, candidate, lead, before, after``: strings that might be secrets, with what stands beside them.

    ``word`` counts words from 0, and ``part`` the strings within a word. A
    candidate has 12 or more characters, both letters and digits among them,
    or follows a secret word; then it can be anything. ``lead`` is the text
    before it in its word. Null and empty texts have none.
    """
    mixed = lambda word: word.rlike(r"[A-Za-z].*\d|\d.*[A-Za-z]")
    names_secret = lambda word: word.rlike(rf"{_NAME}(?:{_ASSIGNS})?[\"'`(]*$")
    assigns = lambda word: word.rlike(r"^(?::=|=>|={1,3}|:|is)$")

    def in_context(words: Column) -> Column:
        near = lambda i: F.right(F.coalesce(F.get(words, i), F.lit("")), F.lit(NEAR_CHARS))
        given = lambda i: names_secret(near(i - 1)) | (assigns(near(i - 1)) & names_secret(near(i - 2)))
        possible = lambda word: ((F.length(word) >= 12) & word.rlike(r"\d")) | word.rlike(rf"{_NAME}{_ASSIGNS}")
        marked = F.transform(words, lambda word, i: F.when((possible(word) | given(i)) & ~assigns(word), i))
        return F.transform(
            F.array_compact(marked),
            lambda i: F.struct(
                i.alias("word"),
                F.concat(F.when(given(i), _GIVEN).otherwise(""), F.get(words, i)).alias("written"),
                F.transform(
                    F.slice(words, F.greatest(i - WORDS_BEFORE, F.lit(0)) + 1, F.least(i, F.lit(WORDS_BEFORE))),
                    lambda word: F.right(word, F.lit(NEAR_CHARS)),
                ).alias("before"),
                F.left(F.get(words, i + 1), F.lit(NEAR_CHARS)).alias("after"),
            ),
        )

    others = [c for c in docs.columns if c != "text"]
    words = docs.select(*others, F.inline(let(words_of(F.col("text")), in_context)))
    # The text before each candidate of a word reaches back over the one before it.
    found = F.regexp_extract_all("written", F.lit(CANDIDATE_PATTERN), F.lit(0))
    between = F.split("written", CANDIDATE_PATTERN, -1)
    parts = F.zip_with(
        F.arrays_zip(found.alias("candidate"), F.concat(F.array(F.lit("")), found).alias("previous")), between,
        lambda part, gap: F.struct(part["candidate"].alias("candidate"), F.right(F.concat(part["previous"], gap), F.lit(NEAR_CHARS)).alias("lead")),
    )
    each = words.select(*others, "word", "before", "after", F.posexplode(parts).alias("part", "found")).select(
        *others, "word", "part", "found.candidate", "found.lead", "before", "after"
    )
    named = F.col("lead").rlike(rf"{_NAME}{_ASSIGNS}[\"'`(]*$")
    wanted = each.where(F.col("candidate").isNotNull() & (named | ((F.length("candidate") >= 12) & mixed(F.col("candidate")))))
    return wanted.withColumn("lead", F.regexp_replace("lead", f"^{_GIVEN}", ""))


def common_words(found: DataFrame, most: int = 500) -> list[str]:
    """The most frequent words of four letters or more beside the candidates, at most ``most``."""
    words = found.select(F.explode("before").alias("near")).select(F.lower("near").alias("near")).where(r"near rlike '^[a-z]{4,20}$'")
    return [row["near"] for row in words.groupBy("near").count().orderBy(F.desc("count"), "near").limit(most).collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the columns of ``FEATURES``; ``dictionary`` lists ordinary words."""
    candidate = F.col("candidate")
    near = F.transform(F.concat("before", F.array(F.coalesce("after", F.lit("")))), lambda word: F.regexp_replace(F.lower(word), r"^\W+|\W+$", ""))
    # As in password=..., before the candidate or at its own beginning.
    name = F.lower(F.regexp_extract(F.concat("lead", F.lit("\n"), "candidate"), r"(\w+)[\"'\])]*[=:]+>?[\"'`(]*\n|\n(\w+)=", 0))
    name = F.regexp_replace(name, r"\W+", "")
    words = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or r"\b\B"
    known = lambda listed: F.size(F.array_intersect(F.concat(near, F.array(name), F.split(name, "_")), F.array(*map(F.lit, listed))))
    share = lambda pattern: F.regexp_count(candidate, F.lit(pattern)) / F.length(candidate)
    features = {
        "length": F.length(candidate),
        "alternations": share(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=\d)(?=\D)"),
        "digit_share": share(r"\d"),
        "upper_share": share(r"[A-Z]"),
        "hex_only": candidate.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"),
        "word_share": 1 - F.length(F.regexp_replace(F.lower(candidate), f"({words})", "")) / F.length(candidate),
        "path_like": candidate.rlike(r"/.*/|^[./~]|\.[a-z]{1,4}$") & ~candidate.rlike(r"=$"),
        "assigned": F.coalesce(F.element_at(F.concat(F.array(F.lit("")), "before"), -1), F.lit("")).rlike(r"[=:]$") | (name != ""),
        "secret_words": known(SECRET_WORDS),
        "harmless_words": known(HARMLESS_WORDS),
    }
    return found.withColumns({feature: value.cast("double") for feature, value in features.items()})


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def fit(findings: DataFrame, dictionary: list[str], max_findings: int = 20_000) -> RandomForestClassificationModel:
    """A forest trained on ``findings``: rows of ``doc_id``, ``text`` with a candidate, and ``label`` (1: a secret).

    At most ``max_findings`` are used, chosen by a hash of their id.
    """
    spark = findings.sparkSession
    path = f"{workspace(spark, 'secret-forest')}/findings"
    # Training passes over its rows several times, so they are chosen and written once.
    chosen = findings.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_findings)
    candidates(chosen.select("doc_id", "text", "label")).write.parquet(path)
    training = _assembled(with_features(spark.read.parquet(path), dictionary))
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=1)
    return forest.fit(training.select("features", F.col("label").cast("double").alias("label")))


def scan(docs: DataFrame, findings: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``doc_id, word, part, candidate, score, secret``: every candidate of ``docs`` with the forest's verdict.

    ``findings`` are labelled examples (see :func:`fit`). Only ``doc_id`` and
    ``text`` of ``docs`` are read; repeated rows are judged each for itself.
    """
    spark = docs.sparkSession
    path = workspace(spark, "secret-scan")
    candidates(docs.select("doc_id", "text")).write.parquet(f"{path}/candidates")
    found = spark.read.parquet(f"{path}/candidates")
    dictionary = common_words(found)
    judged = fit(findings, dictionary).transform(_assembled(with_features(found, dictionary)))
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", "word", "part", "candidate", score.alias("score"), (score >= least_score).alias("secret"))
