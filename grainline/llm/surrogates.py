"""Personal data replaced by invented data of the same kind.

Each person, address or number is replaced by a surrogate derived from it and
a secret key, the same one wherever it appears, so that a text still tells
who is who. A surrogate keeps the kind and the written form: digits stay
digits, separators stay in place, and names keep gender and script. Surrogates
that fall together, or that equal real data of the corpus, are drawn again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from grainline.llm.person_names import GIVEN_NAMES, LATIN_SURNAMES, NO_GIVEN_NAMES, PARTICLES, SURNAMES, TITLES
from grainline.session import workspace


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that shares their beginnings, so that a long list costs little."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        by_letter.setdefault(word[:1], []).append(word[1:])
    branches = [letter + (_one_of(rest) if letter else "") for letter, rest in sorted(by_letter.items(), reverse=True)]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


# A capitalised word of a name, without the 's of a genitive.
_NAME_WORD = r"\p{Lu}\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"

_DATE = r"(?:(?:19|20)\d\d[ ./-](?:[01]?\d[ ./-][0-3]?\d|(?:19|20)\d\d)|[0-3]?\d[ ./-][0-3]?\d[ ./-](?:19|20)\d\d)(?!\d)"
# Groups of two to four digits, 8 to 15 digits in all; after a country code or in front, a group can be shorter.
_PHONE_GROUPS = (
    rf"(?<!\d[ .-])(?!{_DATE})(?=\+?\(?(?:\d[ .()-]{{0,3}}){{7,14}}\d(?![ .-]?\d))"
    r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}|\(\d{1,4}\)[ .-]?\d{2,4}|\d{2,4})(?:[ .-]\d{2,4})+"
)
_HEX = r"[0-9A-Fa-f]{1,4}"
# What is looked for, by kind; a match belongs to the first kind that fits it whole.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)+",
    "ip": r"(?<![\p{L}\p{N}.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![\p{{L}}\p{{N}}:])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{4}[ -]?){3}\d{1,7}(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
    rf"|{_PHONE_GROUPS}|\+\d{{8,15}}|\d{{10,15}})(?![\p{{L}}\p{{N}}])",
} | {
    f"name {script} {gender}": rf"(?<![\p{{L}}\p{{N}}]){_one_of(names)}(?:-{_NAME_WORD})?(?: \p{{Lu}}\.)?(?: {_NAME_WORD})+"
    for (script, gender), names in GIVEN_NAMES.items()
} | {
    # People known by a title, a surname or an earlier mention only.
    "name other": rf"{_NAME_WORD}(?: {_NAME_WORD})*",
}
_TITLED = rf"(?<=(?<!\p{{L}}){_one_of(TITLES)}\.? ){PATTERNS['name other']}"
_BY_SURNAME = rf"(?!{_one_of(NO_GIVEN_NAMES + TITLES)} ){_NAME_WORD} {_one_of(LATIN_SURNAMES)}(?![\p{{L}}\p{{N}}])"


def _any_pattern() -> str:
    """All patterns in one. What a kind can begin with is looked at first, so most words are passed over at once."""
    numbers = [PATTERNS[kind] for kind in ("ip", "card", "ssn", "phone")]
    capitals = [pattern for kind, pattern in PATTERNS.items() if kind == "iban" or (kind.startswith("name") and kind != "name other")]
    capitals += [_TITLED, _BY_SURNAME]
    guarded = rf"{PATTERNS['email']}|(?=[0-9A-Fa-f]{{0,4}}:[0-9A-Fa-f:]){PATTERNS['ipv6']}|(?=[\d+(])(?:{'|'.join(numbers)})|(?=\p{{Lu}})(?:{'|'.join(capitals)})"
    return rf"(?<![\p{{L}}\p{{N}}])(?:{guarded})"


_ANY = _any_pattern()
MAX_DRAWS = 60


def _kind(found: Column) -> Column:
    return reduce(
        lambda later, kind: F.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(later),
        reversed(PATTERNS),
        F.lit(None).cast("string"),
    )


def _full_ipv6(found: Column) -> Column:
    """The address with all eight groups and no leading zeros."""
    sides = F.split(F.lower(found), "::", -1)
    groups = lambda at: F.array_remove(F.split(F.coalesce(F.get(sides, F.lit(at)), F.lit("")), ":"), "")
    left_out = F.greatest(8 - F.size(groups(0)) - F.size(groups(1)), F.lit(0))
    full = F.concat(groups(0), F.array_repeat(F.lit("0"), left_out), groups(1))
    return F.array_join(F.transform(full, lambda group: F.regexp_replace(group, "^0+(?=.)", "")), ":")


def _identity(kind: Column, found: Column) -> Column:
    """What makes two mentions the same: case and separators do not count, nor a phone's country code or the 0 in its place."""
    local = F.regexp_replace(F.regexp_replace(found, r"^\+\d{1,3}(?=[ (.-])", ""), r"\D", "")
    plain = F.upper(F.regexp_replace(found, r"[^\p{L}\p{N}]", ""))
    return F.when(kind.isin("email", "ip") | kind.startswith("name"), F.lower(found)).when(
        kind == "phone", F.substring(F.regexp_replace(local, "^0", ""), -10, 10)
    ).when(kind == "ipv6", _full_ipv6(found)).otherwise(plain)


def _drawn(text: Column, stream: Column) -> Column:
    """``text`` with each letter and digit replaced by one drawn from ``stream``, a string of hex digits."""
    def drawn(letter: Column, i: Column) -> Column:
        number = F.conv(F.substr(stream, (i * 2) % 60 + 1, F.lit(3)), 16, 10).cast("int")
        pick = lambda choices: F.substr(F.lit(choices), number % len(choices) + 1, F.lit(1))
        return (
            F.when(letter.rlike(r"\d"), pick("0123456789"))
            .when(letter.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .when(letter.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz"))
            .otherwise(letter)
        )

    return F.array_join(F.transform(F.split(text, ""), drawn), "")


def _surrogate(key: str) -> Column:
    """The surrogate identity of ``(kind, identity, draw)``."""
    secret = F.sha2(F.lit(key), 256)
    stream = F.sha2(F.concat(secret, F.sha2(F.concat_ws("|", secret, "kind", "identity", "draw"), 256)), 256)
    number = lambda at: F.conv(F.substr(stream, F.lit(at), F.lit(6)), 16, 10).cast("int")
    pick = lambda names, at: F.element_at(F.split(F.lit(" ".join(names)), " "), number(at) % len(names) + 1)
    result = F.when(F.col("kind") == "email", F.concat(
        _drawn(F.substring_index("identity", "@", 1), stream),
        F.when(F.col("draw") > 4, F.substr(stream, F.lit(40), F.col("draw"))).otherwise(""),  # short names run out
        F.lit("@"), F.substr(F.sha2(F.concat(secret, F.substring_index("identity", "@", -1)), 256), F.lit(1), F.lit(8)), F.lit(".example"),
    )).when(F.col("kind") == "ip", F.concat_ws(".", *[number(at) % 254 + 1 for at in (1, 7, 13, 19)])).when(
        F.col("kind") == "ipv6", F.concat_ws(":", F.lit("2001:db8"), *[F.substr(stream, F.lit(at), F.lit(4)) for at in range(1, 25, 4)])
    )
    more_of = lambda surnames: [
        F.when(F.col("draw") > 3 * i, F.concat(F.lit("-"), pick(surnames, 20 + 7 * i))).otherwise("") for i in range(1, 5)
    ]
    result = result.when(F.col("kind") == "name other", F.concat(pick(LATIN_SURNAMES, 9), *more_of(LATIN_SURNAMES)))
    for (script, gender), names in GIVEN_NAMES.items():
        surnames = SURNAMES[script, gender]
        more = more_of(surnames)
        result = result.when(F.col("kind") == f"name {script} {gender}", F.concat(pick(names, 1), F.lit(" "), pick(surnames, 9), *more))
    iban = F.concat(F.substr("identity", F.lit(1), F.lit(2)), _drawn(F.substr("identity", F.lit(3)), stream))
    return result.when(F.col("kind") == "iban", iban).otherwise(_drawn(F.col("identity"), stream))


def _surrogates(spark: SparkSession, entities: DataFrame, key: str, path: str) -> DataFrame:
    """``kind, identity, surrogate`` for distinct entities, no two alike and none equal to a real one."""
    own = Window.partitionBy("kind", F.lower("surrogate")).orderBy("identity")
    real = entities.select(F.col("kind").alias("real_kind"), F.lower("identity").alias("real_identity"))
    waiting, accepted = entities.withColumn("draw", F.lit(0)), []
    for draw in range(MAX_DRAWS):
        drawn = waiting.withColumn("surrogate", _surrogate(key))
        taken = reduce(DataFrame.union, [d.select("kind", F.lower("surrogate")) for d in accepted], real).distinct()
        clash = (F.col("kind") == F.col("real_kind")) & (F.lower("surrogate") == F.col("real_identity"))
        marked = drawn.withColumn("place", F.row_number().over(own)).join(taken.withColumn("taken", F.lit(True)), clash, "left")
        good = (F.col("place") == 1) & F.col("taken").isNull()
        marked.select("kind", "identity", "draw", "surrogate", good.alias("good")).write.parquet(f"{path}/draw-{draw}")
        marked = spark.read.parquet(f"{path}/draw-{draw}")
        accepted.append(marked.where("good").select("kind", "identity", "surrogate"))
        waiting = marked.where("not good").select("kind", "identity", (F.col("draw") + 1).alias("draw"))
        if waiting.isEmpty():
            return reduce(DataFrame.union, accepted)
    raise ValueError("some kind of personal data has more members in this corpus than there are surrogates of its form")


def _written_like(found: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the written form of the mention: its separators, capitals and country code."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=[ (.-])", 0)
    rest = F.substr(found, F.length(code) + 1)
    empty = F.struct(F.lit("").alias("text"), F.length(surrogate).alias("left"))
    def put(done: Column, letter: Column) -> Column:
        given = letter.rlike(r"[\p{L}\p{N}]") & (done["left"] > 0)
        return F.struct(
            F.concat(F.when(given, F.substr(surrogate, done["left"], F.lit(1))).otherwise(letter), done["text"]).alias("text"),
            F.when(given, done["left"] - 1).otherwise(done["left"]).alias("left"),
        )
    # From the right, where numbers with and without their country code agree.
    placed = F.aggregate(F.reverse(F.split(rest, "")), empty, put)["text"]
    named = F.when(found == F.upper(found), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind.isin("email", "ip", "ipv6") | kind.startswith("name"), named).otherwise(F.concat(code, placed))


def _with_short_mentions(personal: DataFrame) -> DataFrame:
    """``personal`` with the column ``pattern``: all that is looked for in a text, the parts of its people's names included."""
    people = F.filter("found", lambda found: found.rlike(rf"^{_NAME_WORD}(?: \p{{Lu}}\.)?(?: {_NAME_WORD})*$"))
    words = F.flatten(F.transform(people, lambda name: F.split(name, " ")))
    parts = F.filter(F.array_distinct(words), lambda word: ~word.isin(PARTICLES) & ~word.endswith(".") & (F.length(word) > 1))
    alone = F.concat(F.lit(rf"{_ANY}|(?<![\p{{L}}\p{{N}}])(?:"), F.array_join(parts, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return personal.withColumn("pattern", F.when(F.size(parts) > 0, alone).otherwise(F.lit(_ANY)))


def _resolved(mentions: DataFrame) -> DataFrame:
    """``mentions`` with short ones given to the person of the same text whose name has them, and ``part``: 0 all, 1 first, -1 last.

    People named in full come before others, and earlier ones before later ones.
    """
    people = mentions.where(F.col("kind").startswith("name"))
    parts = people.select("row", "at", "kind", "identity", F.posexplode(F.split("identity", " ")).alias("i", "short"))
    last = F.when((F.col("i") == 0) & F.col("identity").contains(" "), 1).otherwise(-1)
    order = F.struct((F.col("kind") == "name other").alias("other"), (~F.col("identity").contains(" ")).alias("single"), "at", "i")
    owners = parts.groupBy("row", "short").agg(F.min_by(F.struct("kind", "identity", last.alias("part")), order).alias("owner"))
    short = F.when((F.col("kind") == "name other") & ~F.col("identity").contains(" "), F.col("identity"))
    joined = mentions.withColumn("short", short).join(owners, ["row", "short"], "left")
    known = F.col("owner").isNotNull()
    return joined.select(
        "row", "at", "mention",
        F.when(known, F.col("owner.kind")).otherwise(F.col("kind")).alias("kind"),
        F.when(known, F.col("owner.identity")).otherwise(F.col("identity")).alias("identity"),
        F.when(known & (F.col("identity") != F.col("owner.identity")), F.col("owner.part")).otherwise(0).alias("part"),
    )


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, replaced``: every document, with surrogates, and how often each kind was replaced.

    ``key`` is a secret: without it surrogates cannot be traced, and with the
    same key a corpus gets the same ones again. Null and empty texts stay as
    they are. Repeated rows are treated alike. Only documents with personal
    data are shuffled.
    """
    path = workspace(spark, "surrogates")
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)).alias("found"))
    found.where("size(found) > 0").withColumn("row", F.xxhash64("doc_id", "text")).write.parquet(f"{path}/found")
    # Once a text names a person, their surname or given name alone means them too.
    personal = _with_short_mentions(spark.read.parquet(f"{path}/found")).withColumn("found", F.regexp_extract_all("text", "pattern", F.lit(0)))
    mentions = personal.select("row", F.posexplode("found").alias("at", "mention")).distinct().withColumn("kind", _kind(F.col("mention")))
    mentions = mentions.where("kind is not null").withColumn("identity", _identity(F.col("kind"), F.col("mention")))
    _resolved(mentions).write.parquet(f"{path}/mentions")
    mentions = spark.read.parquet(f"{path}/mentions")
    entities = mentions.select("kind", "identity").distinct()
    surrogates = _surrogates(spark, entities, key, path)
    surrogate = F.when(F.col("part") == 0, F.col("surrogate")).otherwise(F.call_function("substring_index", F.col("surrogate"), F.lit(" "), F.col("part")))
    written = _written_like(F.col("mention"), F.col("kind"), surrogate)
    by_row = (
        mentions.join(surrogates, ["kind", "identity"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("at", written.alias("written"), "kind"))).alias("written"))
    )
    # The text between the mentions, and the surrogates, in turn.
    between = F.split("text", F.col("pattern"), -1)
    joined = F.array_join(F.zip_with(between, F.col("written.written"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    counts = F.aggregate(
        "written.kind", F.array().cast("array<string>"), lambda kinds, kind: F.array_append(kinds, F.substring_index(kind, " ", 1))
    )
    changed = personal.join(by_row, "row").select("doc_id", joined.alias("text"), counts.alias("replaced"))
    clean = found.where(F.coalesce(F.size("found"), F.lit(0)) <= 0).select("doc_id", "text", F.array().cast("array<string>").alias("replaced"))
    return clean.unionByName(changed)
