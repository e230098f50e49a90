"""Near duplicates by SimHash fingerprints, found with tables of pivot distances.

Two fingerprints link when they differ in few bits. The distance to a fixed
reference fingerprint (a pivot) changes by at most the number of differing
bits, so a pair whose distances to any pivot lie further apart than the bound
is discarded without being compared. Pairs are only looked at among
fingerprints that agree in some blocks of bits, as every pair within the bound
must; what the pivots leave is verified bit by bit.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.llm.components import connected_components
from grainline.llm.text import ship_by_value
from grainline.session import workspace

FINGERPRINT_BITS = 64
HASH_SEED = 42
PIVOTS = 16
# Fingerprints of one bucket that are compared in one go; larger buckets are
# dealt into parts, and each pair of parts is compared apart.
BUCKET_ROWS = 4096


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    ASCII capitals count as small letters. Each shingle votes with its XXH64;
    a bit is set when over half of the shingles set it. Fewer words than a
    shingle count as one shingle; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *after], after[min(shingle_words, len(words)) - 1 :])
    digests = b"".join([xxhash.xxh64_digest(joined[start : end - 1], HASH_SEED) for start, end in spans])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[start : start + (1 << 14)], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def simhash(text: Column | str, shingle_words: int) -> Column:
    """:func:`fingerprint_of` as a column of signed 64-bit numbers with the same bits."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(x, shingle_words) for x in texts], np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, "long")(text)


def pivot_fingerprints() -> np.ndarray:
    """The reference fingerprints: hashes of their own numbers."""
    return np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(PIVOTS)], np.uint64)


def _links_within(bucket: np.ndarray, prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Linked positions that tie together all fingerprints linked within the buckets.

    Rows are sorted by bucket and distance to the first pivot. A pair that is
    tied already, through others, is skipped, so a bucket gives fewer links
    than it has rows.
    """
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    parent = np.arange(len(prints))
    links = []
    first, step = np.arange(len(prints)), 0
    while len(first):
        step += 1
        first = first[first + step < len(prints)]
        second = first + step
        first = first[(bucket[first] == bucket[second]) & (table[second, 0] - table[first, 0] <= max_bits)]
        second = first + step
        apart = parent[first] != parent[second]
        one, other = first[apart], second[apart]
        close = np.abs(table[one] - table[other]).max(axis=1, initial=0) <= max_bits
        one, other = one[close], other[close]
        close = np.bitwise_count(prints[one] ^ prints[other]) <= max_bits
        for i, j in zip(one[close].tolist(), other[close].tolist()):
            a, b = i, j
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, j))
        if close.any():
            while (up := parent[parent]).tolist() != parent.tolist():
                parent = up
    return links


def _link_buckets(max_bits: int):
    """Batches of ``(bucket, fingerprint)``, sorted, to batches of linked fingerprints."""

    def links(batches):
        import pyarrow as pa

        pivots = pivot_fingerprints()

        def linked(bucket, prints):
            pairs = np.array(_links_within(bucket, prints.view(np.uint64), pivots, max_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], ["one", "other"])

        bucket, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            bucket = np.concatenate([bucket, batch.column("bucket").to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column("print").to_numpy(zero_copy_only=False)])
            whole = int(np.argmax(bucket == bucket[-1])) if len(bucket) else 0  # the last bucket may go on
            if whole:
                yield linked(bucket[:whole], prints[:whole])
                bucket, prints = bucket[whole:], prints[whole:]
        yield linked(bucket, prints)

    return links


def fingerprint_links(prints: DataFrame, max_bits: int, spare_blocks: int = 2) -> DataFrame:
    """Links ``(one, other)`` that join all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per fingerprint in its column ``print``. The bits
    are cut into ``max_bits + spare_blocks`` blocks: a pair within the bound
    agrees in ``spare_blocks`` of them at least, so it meets in the bucket of
    that choice. More spare blocks make smaller buckets and more copies; the
    result is the same. Links chain: a pair within the bound is either given
    or joined by other links.
    """
    blocks = max_bits + spare_blocks
    edges = [FINGERPRINT_BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    buckets = []
    for i, chosen in enumerate(combinations(masks, spare_blocks)):
        mask = sum(chosen)
        signed = mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        buckets.append(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed).cast("long"))))
    keyed = prints.select("print", F.explode(F.array(*buckets)).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BUCKET_ROWS)
    pivot = int(pivot_fingerprints()[:1].view(np.int64)[0])
    dealt = (
        keyed.join(shared, "bucket")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("print"), "parts"))
        .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .where("parts = 1 or part <> against")
        .select(F.xxhash64("bucket", F.least("part", "against"), F.greatest("part", "against")).alias("bucket"), "print")
    )
    return (
        dealt.repartition("bucket")
        .sortWithinPartitions("bucket", F.bit_count(F.col("print").bitwiseXOR(F.lit(pivot).cast("long"))))
        .mapInArrow(_link_buckets(max_bits), "one long, other long")
    )


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest
    ``doc_id`` that can be reached over fingerprints differing in at most
    ``max_bits`` bits. Null and blank texts have fingerprint zero and link like
    any other. Repeated rows each get their row; a null ``doc_id`` stays null
    and is never a component's smallest unless it has no other. Only
    ``doc_id`` and ``text`` are read, whatever other columns there are.
    """
    root = workspace(spark, "near-duplicates")
    docs.select("doc_id", simhash("text", shingle_words).alias("print")).write.parquet(f"{root}/prints")
    prints = spark.read.parquet(f"{root}/prints")
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("smallest"))
    links = fingerprint_links(smallest.select("print"), max_bits)
    found = connected_components(spark, links, "one", "other").withColumnRenamed("node", "print")
    member = smallest.join(found, "print", "left").withColumn("component", F.coalesce("component", "print"))
    named = member.join(member.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
    return prints.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their near-duplicate group.

    All columns are kept. Rows without a ``doc_id`` stay, since nothing says
    which of them to prefer; of rows that repeat the chosen ``doc_id``, all stay.
    """
    groups = near_duplicate_groups(spark, docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.alias("all_rows").join(dropped.alias("dropped"), F.expr("all_rows.doc_id = dropped.doc_id"), "left_anti")


ship_by_value(__name__)
