"""Phrases whose words stand together more often than their parts suggest.

A phrase can only be frequent if the phrases without its first and without its
last word are. So phrases grow word by word.

Few phrases are kept in a trie that every task gets: what follows them in the
texts are the candidates of the next length, and a last pass counts all
candidates by language. All places of the texts step through the trie at once,
level by level, and the states that end a candidate are counted. Tries are
double arrays. Each word has a number, read as two digits, so a state has few
possible followers and the arrays stay dense.

Many phrases, as large corpora have, are counted by a shuffle for each length.
Tasks then get a bit filter of the frequent phrases of the length before. It
lets through all of them and a few others, which the counts drop.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.llm.text import Numbering, in_slices, ship_by_value
from grainline.operators.joins import bounded_broadcast
from grainline.session import workspace

# Phrases that a trie holds at most; more are counted by shuffles.
PHRASES_PER_TRIE = 50_000
# Bits of a filter for each phrase in it, and the binary logarithm of the most that a filter has.
BITS_PER_PHRASE, LARGEST_FILTER = 16, 28
# Languages whose counts a task holds before it hands them on.
LANGUAGES_AT_ONCE = 16
# Phrases whose counts travel in one row, and places of phrases a task gathers before it counts them.
BLOCK = 4096
PLACES_AT_ONCE = 1_000_000
# Rows in one batch of results.
ROWS_AT_ONCE = 1 << 16
# Characters that are numbered together, and how many such slices a task holds at once.
SLICE_CHARACTERS = 1 << 20
SLICES_AT_ONCE = 4
# Parquet looks at a page's size only after 100 rows unless told otherwise; that many slices fill memory.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "4", "parquet.block.size.row.check.min": "4"}
UNKNOWN_LANGUAGE = "und"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BREAK = b"."
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)


def number_words(texts, numbers: Numbering) -> np.ndarray:
    """The words of ``texts`` as numbers, 0 where a piece of text ends.

    ASCII capitals count as small letters. Pieces end at punctuation and line
    breaks, words at blanks and tabs. New words are added to ``numbers``.
    """
    numbers[_BREAK]  # the first one, 0
    found = [np.zeros(1, np.int32)]
    for text in texts:
        words = (text or "").encode().lower().translate(_BREAKS).replace(_BREAK, b" . ").split()
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        found.append(found[0])
    return np.concatenate(found)


class PhraseTrie:
    """A double-array trie of phrases (words joined by blanks).

    From state ``s``, digit ``d`` leads to state ``t = base[s] + d`` if
    ``check[t]`` is ``s``. ``ends[t]`` is the number of the phrase that ends
    in ``t``, or -1.
    """

    def __init__(self, phrases: Sequence[str]):
        self.symbols, self.size = Numbering(), len(phrases)
        lengths = np.fromiter((phrase.count(" ") + 1 for phrase in phrases), np.int64, len(phrases))
        words = np.fromiter((self.symbols[word] for phrase in phrases for word in phrase.encode().split(b" ")), np.int64)
        start = np.cumsum(lengths) - lengths
        # One number more than there are words stands for all other words.
        self.bits = max(1, math.ceil(len(self.symbols).bit_length() / 2))
        node, offset, edges = np.zeros(len(phrases), np.int64), 1, []
        for at in range(lengths.max(initial=0)):
            longer = np.flatnonzero(lengths > at)
            symbol = words[start[longer] + at]
            for digit in (symbol >> self.bits, symbol & self.radix - 1):
                made, number = np.unique(node[longer] * self.radix + digit, return_inverse=True)
                edges.append((made // self.radix, made % self.radix))
                node[longer] = offset + number
                offset += len(made)
        parents, digits = (np.concatenate([e[i] for e in edges] or [[]]).astype(np.int64) for i in (0, 1))
        slots = self._place(parents, digits, offset)
        self.ends = np.full(len(self.check), -1, np.int32)
        self.ends[slots[node]] = np.arange(len(phrases))

    @property
    def radix(self) -> int:
        return 1 << self.bits

    def _place(self, parents: np.ndarray, digits: np.ndarray, nodes: int) -> np.ndarray:
        """Give every node (the n-th edge leads to node n + 1) its state; nodes with many followers choose first."""
        first = np.searchsorted(parents, np.arange(nodes + 1))  # edges come in order of their parents
        followers = np.diff(first)
        used = np.zeros(4 * nodes + 4 * self.radix, bool)
        used[0], end, node_base = True, self.radix, np.zeros(nodes, np.int64)
        rng = np.random.default_rng(0)
        for parent in np.argsort(-followers, kind="stable")[: int((followers > 1).sum())]:
            own = digits[first[parent] : first[parent + 1]]
            tries = np.concatenate([rng.integers(0, end, 64), [end]])
            fits = ~used[tries[:, None] + own].any(axis=1)
            base = int(tries[np.argmax(fits)])
            used[base + own] = True
            node_base[parent] = base
            end = max(end, base + int(own[-1]) + 1)
            if end + 2 * self.radix > len(used):
                used = np.concatenate([used, np.zeros(len(used), bool)])
        single = np.flatnonzero(followers == 1)
        if len(used) < end + len(single) + 2 * self.radix:
            used = np.concatenate([used, np.zeros(end + len(single) + 2 * self.radix, bool)])
        free = np.flatnonzero(~used[self.radix :])[: len(single)] + self.radix
        node_base[single] = free - digits[first[single]]
        slots = np.concatenate([[0], node_base[parents] + digits]).astype(np.int64)
        size = int(node_base.max()) + self.radix
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[slots] = node_base
        self.check[slots[1:]] = slots[parents]
        return slots

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the states go on with their symbols, and where to."""
        middle = self.base[state] + (symbol >> self.bits)
        going = np.flatnonzero(self.check[middle] == state)
        middle = middle[going]
        to = self.base[middle] + (symbol[going] & self.radix - 1)
        last = np.flatnonzero(self.check[to] == middle)
        return going[last], to[last]

    def matches(self, words: np.ndarray, names: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: where in ``words`` phrases of that length start, and their numbers.

        ``names`` has the word for each number in ``words``.
        """
        other = len(self.symbols)
        symbol_of = np.fromiter((self.symbols.get(name, other) for name in names), np.int32, len(names))
        symbols = np.append(symbol_of[words], np.int32(other))
        known, to = self._step(np.zeros(len(names), np.int32), symbol_of)
        first = np.zeros(len(names), np.int32)
        first[known] = to
        state, length = first[words], 1
        at = np.flatnonzero(state)
        state = state[at]
        while len(at):
            ends = self.ends[state]
            yield at[ends >= 0], ends[ends >= 0]
            going, state = self._step(state, symbols[np.minimum(at + length, len(words))])
            at, length = at[going], length + 1


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of words, with the words that these stand for; a row for some texts of one language."""
    for docs in batches:
        for part in in_slices(docs, docs["text"], SLICE_CHARACTERS):
            for language, texts in part.groupby("lang")["text"]:
                numbers = Numbering()
                words = number_words(texts, numbers)
                yield pd.DataFrame({"lang": [language], "words": [words.tobytes()], "names": [b" ".join(numbers)]})


def _texts_of(rows: pd.DataFrame) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    for language, words, names in zip(rows["lang"], rows["words"], rows["names"]):
        yield language, np.frombuffer(words, np.int32), names.split(b" ")


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word occurs in each language, and the number of words in each (without a phrase)."""
    for rows in batches:
        of_language = defaultdict(lambda: (Numbering(), []))
        for language, words, names in _texts_of(rows):
            numbers, found = of_language[language]
            number = np.fromiter(map(numbers.__getitem__, names), np.int64, len(names))
            found.append((number, np.bincount(words, minlength=len(names))))
        for language, (numbers, found) in of_language.items():
            counts = np.zeros(len(numbers), np.int64)
            for number, count in found:
                counts[number] += count
            words = pd.DataFrame({"lang": language, "phrase": [name.decode() for name in numbers], "n": counts})[1:]
            yield pd.concat([pd.DataFrame({"lang": [language], "phrase": [None], "n": [counts[1:].sum()]}), words])


def _one_word_longer(trie: PhraseTrie, following: Numbering, length: int):
    """Counts phrases of ``length`` words: one of the trie's and one of the ``following`` words, numbered together.

    The trie has all frequent phrases with a word less. A frequent phrase both starts and ends with one.
    """

    def counted(codes: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        seen, count = np.unique(np.concatenate(codes), return_counts=True)
        codes.clear()
        for i in range(0, len(seen), ROWS_AT_ONCE):
            yield pd.DataFrame({"number": seen[i : i + ROWS_AT_ONCE], "n": count[i : i + ROWS_AT_ONCE]})

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = []
        for rows in batches:
            for _, words, names in _texts_of(rows):
                follower = np.fromiter((following.get(name, -1) for name in names), np.int64, len(names))
                for n, (at, phrase) in enumerate(trie.matches(words, names), 1):
                    if n == length - 1:
                        starts = np.zeros(len(words) + 1, bool)
                        starts[at] = True
                        own = starts[at + 1]
                        at, phrase = at[own], phrase[own]
                        after = follower[words[at + n]]
                        codes.append((phrase * np.int64(len(following)) + after)[after >= 0])
                        break
                if sum(map(len, codes)) > PLACES_AT_ONCE:
                    yield from counted(codes)
        if codes:
            yield from counted(codes)

    return found


def _phrase_counts(trie: PhraseTrie):
    """Counts the trie's phrases in each language: the counts of ``BLOCK`` phrases to a row."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: np.zeros(trie.size, np.int64))

        def results():
            for language, found in totals.items():
                blocks = [(language, i, found[i : i + BLOCK].tobytes()) for i in range(0, trie.size, BLOCK) if found[i : i + BLOCK].any()]
                yield pd.DataFrame(blocks, columns=["lang", "first", "counts"])
            totals.clear()

        for rows in batches:
            for language, words, names in _texts_of(rows):
                for _, phrase in trie.matches(words, names):
                    totals[language] += np.bincount(phrase, minlength=trie.size)
                if len(totals) >= LANGUAGES_AT_ONCE:
                    yield from results()
        yield from results()

    return counts


def _summed(phrases: np.ndarray, least: int):
    """Adds up the blocks of counts, which come in order, and puts phrases in the place of their numbers."""

    def result(key: tuple[str, int], total: np.ndarray) -> pd.DataFrame:
        often = np.flatnonzero(total >= least)
        return pd.DataFrame({"lang": key[0], "phrase": phrases[key[1] + often], "n": total[often]})

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, total = None, None
        for blocks in batches:
            for language, first, counts in zip(blocks["lang"], blocks["first"], blocks["counts"]):
                if key == (language, first):
                    total = total + np.frombuffer(counts, np.int64)
                else:
                    if key:
                        yield result(key, total)
                    key, total = (language, first), np.frombuffer(counts, np.int64)
        if key:
            yield result(key, total)

    return sums


def _named(phrases: np.ndarray, following: np.ndarray):
    """Puts phrases in the place of their numbers."""

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for counts in batches:
            first, last = divmod(counts["number"].to_numpy(), len(following))
            yield pd.DataFrame({"phrase": phrases[first] + " " + following[last]})

    return named


def _values(phrases: DataFrame) -> np.ndarray:
    """All of ``phrases`` in order; no more than a trie holds."""
    return np.sort(phrases.select("phrase").toArrow()["phrase"].to_numpy())


class Vocabulary:
    """The frequent words of each language, numbered from 1.

    A word is found by its hash and then compared, so little is kept beside the text of the words.
    """

    def __init__(self, languages: Sequence[str], words: Sequence[str]):
        self.languages, self.key = Numbering(), 0
        language = np.fromiter((self.languages[x] for x in languages), np.int64, len(languages))
        words = np.array([*(word.encode() for word in words), None], object)[:-1]
        while True:
            hashes = self._hashes(words, language)
            order = np.argsort(hashes)
            self.hashes = hashes[order]
            if (self.hashes[1:] != self.hashes[:-1]).all():
                break
            self.key += 1  # two words have one hash: take others
        self.language, self.words = language[order], pa.array(words[order], pa.binary())

    def _hashes(self, words: np.ndarray, language: np.ndarray | int) -> np.ndarray:
        own = pd.util.hash_array(words, hash_key=f"{self.key:016}", categorize=False)
        return own + np.asarray(language).astype(np.uint64) * _ODD

    def numbers(self, language: str, words: Sequence[bytes]) -> np.ndarray:
        """The number of each word, 0 for those that are not frequent in the language."""
        number = self.languages.get(language)
        if number is None:
            return np.zeros(len(words), np.int64)
        words = np.array([*words, None], object)[:-1]
        at = np.searchsorted(self.hashes, self._hashes(words, number))
        at[at == len(self.hashes)] = 0
        same = pc.equal(self.words.take(pa.array(at)), pa.array(words, pa.binary())).to_numpy(zero_copy_only=False)
        return np.where(same & (self.language[at] == number), at + 1, 0)


def _packed(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The phrases of ``length`` words that start ``at`` these places: a column for each, two words to a number."""
    pairs = [words[at + i] << 32 | (words[at + i + 1] if i + 1 < length else 0) for i in range(0, length, 2)]
    return np.stack(pairs)


def _mixed(packed: np.ndarray) -> np.ndarray:
    """A hash of each packed phrase."""
    mixed = np.zeros(packed.shape[1], np.uint64)
    for pair in packed:
        for _ in range(2):
            mixed = (mixed ^ pair.astype(np.uint64)) * _ODD
            mixed ^= mixed >> np.uint64(32)
    return mixed


def _bits_of(packed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each packed phrase in a filter of ``2 ** size`` bits."""
    mixed, last = _mixed(packed), np.uint64((1 << size) - 1)
    return mixed & last, mixed >> np.uint64(32) & last


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit filter of packed phrases, 64 bits to a number. Its size is bounded; when full it lets more others through."""
    columns = [name for name in phrases.columns if name != "n"]
    size = min(LARGEST_FILTER, max(6, (phrases.count() * BITS_PER_PHRASE).bit_length()))

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bit = np.concatenate(_bits_of(rows[columns].to_numpy().T, size))
            yield pd.DataFrame({"at": (bit >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (bit & np.uint64(63))).view(np.int64)})

    found = phrases.mapInPandas(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(1 << size - 6, np.int64)
    filled[found["at"].to_numpy()] = found["bits"].to_numpy()
    return filled.view(np.uint64)


def _may_hold(filled: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Which packed phrases the filter lets through."""
    first, second = (filled[bit >> np.uint64(6)] >> (bit & np.uint64(63)) for bit in _bits_of(packed, len(filled).bit_length() + 5))
    return (first & second & np.uint64(1)).astype(bool)


def _packed_counts(vocabulary: Vocabulary, shorter: np.ndarray | None, length: int):
    """Counts phrases of ``length`` frequent words; ``shorter`` is the filter of the frequent ones with a word less."""

    def counted(found: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        packed = np.concatenate(found, axis=1)
        found.clear()
        packed = packed[:, np.argsort(_mixed(packed))]
        first = np.flatnonzero(np.append(True, (packed[:, 1:] != packed[:, :-1]).any(axis=0)))
        counts = np.diff(np.append(first, packed.shape[1]))
        for i in range(0, len(first), ROWS_AT_ONCE):
            own = packed[:, first[i : i + ROWS_AT_ONCE]]
            yield pd.DataFrame({**{f"words{k}": pair for k, pair in enumerate(own)}, "n": counts[i : i + ROWS_AT_ONCE]})

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for rows in batches:
            for language, words, names in _texts_of(rows):
                words = vocabulary.numbers(language, names)[words]
                starts = words > 0
                if shorter is not None:
                    for _ in range(length - 2):
                        starts = np.append(starts[:-1] & starts[1:], False)
                    at = np.flatnonzero(starts)  # frequent words only, one less than the length
                    starts[at] = _may_hold(shorter, _packed(words, at, length - 1))
                at = np.flatnonzero(starts[:-1] & starts[1:])
                if len(at):
                    found.append(_packed(words, at, length))
                if sum(part.shape[1] for part in found) > PLACES_AT_ONCE:
                    yield from counted(found)
        if found:
            yield from counted(found)

    return counts


def _unpacked(vocabulary: Vocabulary, length: int):
    """Puts languages and phrases in the place of packed phrases."""

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages = np.array([*vocabulary.languages], object)
        for rows in batches:
            pairs = [rows[f"words{k}"].to_numpy() for k in range((length + 1) // 2)]
            numbers = [number - 1 for pair in pairs for number in (pair >> 32, pair & 0xFFFFFFFF)][:length]
            phrases = pc.binary_join_element_wise(*(vocabulary.words.take(pa.array(number)) for number in numbers), b" ")
            yield pd.DataFrame({"lang": languages[vocabulary.language[numbers[0]]], "phrase": phrases.cast(pa.string()).to_pandas(), "n": rows["n"]})

    return unpacked


def phrase_counts(
    spark: SparkSession, docs: DataFrame, max_words: int, least: int, phrases_per_trie: int = PHRASES_PER_TRIE
) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases of up to ``max_words`` words that occur ``least`` times in a language,
    and ``lang, n`` with the number of words in each."""
    root = workspace(spark, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    total = F.sum("n").alias("n")
    texts.mapInPandas(_numbered, "lang string, words binary, names binary").write.options(**LARGE_ROWS).parquet(f"{root}/texts")
    # A row of numbered texts is large, so they are read in a session of their own with small batches.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(SLICES_AT_ONCE))
    texts = session.read.parquet(f"{root}/texts")
    counted = texts.mapInPandas(_word_counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(total)
    counted = saved(counted.where(F.col("phrase").isNull() | (F.col("n") >= least)), "words")
    words, totals = counted.where("phrase is not null"), counted.where("phrase is null").select("lang", "n")

    def by_trie() -> DataFrame | None:
        """The counts, or None if there are too many phrases for a trie."""
        levels = [words.select("phrase").distinct()]
        number = levels[0].count()
        for length in range(2, max_words + 1):
            if number > phrases_per_trie:
                return None
            phrases, last = _values(levels[-1]), _values(levels[-1].select(F.substring_index("phrase", " ", -1).alias("phrase")).distinct())
            following = Numbering((word.encode(), i) for i, word in enumerate(last))
            longer = texts.mapInPandas(_one_word_longer(PhraseTrie(phrases), following, length), "number long, n long")
            longer = saved(longer.groupBy("number").agg(total).where(F.col("n") >= least).select("number"), f"numbers-{length}")
            number += longer.count()
            levels.append(saved(longer.mapInPandas(_named(phrases, last), "phrase string"), f"phrases-{length}"))
        if number > phrases_per_trie:
            return None
        phrases = _values(reduce(DataFrame.unionByName, levels))
        blocks = texts.mapInPandas(_phrase_counts(PhraseTrie(phrases)), "lang string, first int, counts binary")
        blocks = blocks.repartition("lang", "first").sortWithinPartitions("lang", "first")
        return saved(blocks.mapInPandas(_summed(phrases, least), "lang string, phrase string, n long"), "counts")

    def by_shuffles() -> DataFrame:
        frequent = words.select("lang", "phrase").toArrow()
        vocabulary = Vocabulary(frequent["lang"].to_pylist(), frequent["phrase"].to_pylist())
        counts, shorter = [words], None
        for length in range(2, max_words + 1):
            columns = [f"words{k}" for k in range((length + 1) // 2)]
            found = texts.mapInPandas(_packed_counts(vocabulary, shorter, length), ", ".join(f"{x} long" for x in [*columns, "n"]))
            found = saved(found.groupBy(*columns).agg(total).where(F.col("n") >= least), f"packed-{length}")
            counts.append(saved(found.mapInPandas(_unpacked(vocabulary, length), "lang string, phrase string, n long"), f"counts-{length}"))
            if length < max_words:
                shorter = _filter_of(found)
        return reduce(DataFrame.unionByName, counts)

    counts = by_trie()
    return by_shuffles() if counts is None else counts, totals


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    max_words: int = 4,
    least: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
    phrases_per_trie: int = PHRASES_PER_TRIE,
) -> DataFrame:
    """The strongest phrases of each language in ``docs`` (``lang``, ``text``).

    A phrase has 2 to ``max_words`` words within one piece of text and occurs
    ``a >= least`` times. Cut in two, its parts occur ``l`` and ``r`` times;
    its ``score`` is ``2000000 * a / (l + r)``, rounded down, at the cut that
    makes it lowest (the first such). A phrase inside a longer one that occurs
    at least ``covered_percent`` as often is left out. Returned are ``lang,
    rank, phrase, a, l, r, n, score`` for the ``top`` phrases of each language
    by score, then number, then text; ``n`` is the number of words in the
    language. Null texts are empty; a null language is ``und``. Other columns
    are not read. Without texts there are no phrases.
    """
    counts, totals = phrase_counts(spark, docs, max_words, least, phrases_per_trie)
    exact = lambda name, digits=20: F.col(name).cast(f"decimal({digits},0)")
    phrases = counts.withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("parts", exact("l") + exact("r")).withColumn("twice", exact("a") * F.lit(2_000_000))
    scored = cuts.withColumn("score", F.expr("twice div parts")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inside = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda first: part(first, length)),
    ))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inside).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    covered = F.coalesce(exact("longest") * 100 >= exact("a") * covered_percent, F.lit(False))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (
        scored.join(longer, ["lang", "phrase"], "left").where(~covered)
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    )
    return ranked.join(bounded_broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


ship_by_value(__name__)
