"""The trie of conversation openings, from sorted conversations and range minima.

Sorted by their turns, the conversations that share an opening stand side by
side. How many turns each shares with the one before it is kept in a sparse
table of range minima; for any opening, a binary search to the left and one to
the right then give the interval of its members, independently of all others.

The sort deals conversations into ranges that are worked on apart. Openings
that reach over a range's border are added up from their parts afterwards;
there are at most as many at each border as the two conversations there share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainline.llm.text import ship_by_value
from grainline.operators.joins import bounded_broadcast
from grainline.session import workspace

# Ids joined to one piece of text where the list of ids crosses a border.
PIECE_IDS = 256
# Bytes of the digest that stands for a turn.
TURN_BYTES = 16

NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, part int, ends array<string>"
)


class RangeMinimum:
    """Minima of any run of ``values``, from a table of the minima of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minima of ``values[first : last + 1]``; no run may be empty."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k, minima in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << k) + 1])
        return found

    def left_extent(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far left of ``at`` one gets while ``values`` at every place left stay at ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            start = at - (1 << k) + 1
            go = (start >= 0) & (self.levels[k][np.maximum(start, 0)] >= least)
            at[go] -= 1 << k
        return at

    def right_extent(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far right of ``at`` one gets while ``values`` at every place reached stay at ``least`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            fits = at + 1 < len(self.levels[k])
            go = fits & (self.levels[k][np.where(fits, at + 1, 0)] >= least)
            at[go] += 1 << k
        return at


def shared_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two sequences of turn digests begin."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN_BYTES
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // TURN_BYTES


def _opening_keys(path: bytes, depth: int) -> list[bytes]:
    """Keys of the openings of 0 to ``depth`` turns of ``path``."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for i in range(depth):
        digest.update(path[i * TURN_BYTES : (i + 1) * TURN_BYTES])
        keys.append(digest.digest())
    return keys


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def nodes_of_range(rows: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """The openings found in one range of sorted conversations.

    ``rows`` has ``part, conv_id, path, chars``: in ``path`` the digests of
    the turns one after the other, in ``chars`` their lengths. The one row of
    ``edges`` has the paths next to the range, ``before`` and ``after``, null
    where there are none. An opening that continues beyond the range has its
    key in ``node`` and holds the sums of this range alone; one whose parent
    does so has the parent's key in ``parent``.
    """
    rows = rows.sort_values(["path", "conv_id"], kind="stable")
    ids, paths = rows["conv_id"].to_numpy(np.int64), rows["path"].tolist()
    before, after = edges["before"].iloc[0], edges["after"].iloc[0]
    n, turns = len(ids), np.array([len(p) // TURN_BYTES for p in paths], np.int64)
    # shared[i]: turns that conversation i shares with the one before it; -1 where there is none.
    shared = np.array(
        [-1 if before is None else shared_turns(before, paths[0]), *map(shared_turns, paths, paths[1:])], np.int64
    )
    shared_after = -1 if after is None else shared_turns(paths[-1], after)
    turns_before = np.concatenate([[0 if before is None else len(before) // TURN_BYTES], turns[:-1]])
    minima, smallest = RangeMinimum(shared), RangeMinimum(ids)

    # Characters of all turns up to any place, over all conversations in a row.
    start = np.concatenate([[0], np.cumsum(turns)])
    upto = np.concatenate([[0], np.cumsum(np.concatenate([np.asarray(c, np.int64) for c in rows["chars"]] or [[]]))]).astype(np.int64)
    total = upto[start[1:]] - upto[start[:-1]]
    new_text = total - (upto[start[:-1] + np.maximum(shared, 0)] - upto[start[:-1]])
    new_leaf = (turns > shared) & (turns_before > shared)
    sums = lambda values: np.concatenate([[0], np.cumsum(values)]).astype(np.int64)
    total_sum, text_sum, leaf_sum = sums(total), sums(new_text), sums(new_leaf)

    # Every opening once, at the first conversation of the range that has it.
    first_depth = shared + 1
    first_depth[0] = 0
    count = turns - first_depth + 1
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + first_depth[at]

    def members(at, depth):
        # The range's first conversation has nothing left of it, whatever it shares with the range before.
        return np.maximum(minima.left_extent(at, depth), 0), minima.right_extent(at, depth)

    left, right = members(at, depth)
    crosses = lambda left, right, depth: ((left == 0) & (shared[0] >= depth)) | ((right == n - 1) & (shared_after >= depth))
    open_node = crosses(left, right, depth)
    begun_before = (left == 0) & (shared[0] >= depth)

    parent_depth = np.maximum(depth - 1, 0)
    parent_left, parent_right = members(at, parent_depth)
    open_parent = crosses(parent_left, parent_right, parent_depth) & (depth > 0)
    # Openings are in order of place and depth, so a parent's number can be looked up.
    width = int(turns.max()) + 1
    parent = np.searchsorted(at * width + depth, parent_left * width + parent_depth)
    children = np.bincount(parent[(depth > 0) & ~begun_before], minlength=len(at))

    above = upto[start[at] + parent_depth] - upto[start[at]]
    convs = right - left + 1
    texts = total_sum[right + 1] - total_sum[left] - convs * above
    once = text_sum[right + 1] - text_sum[left + 1] + np.where(begun_before, new_text[left], total[left] - above)
    leaves = leaf_sum[right + 1] - leaf_sum[left + 1] + np.where(begun_before, new_leaf[left], 1)

    # Conversations that end with an opening come first among its members.
    same = np.concatenate([[False], (shared[1:] == turns[1:]) & (turns[:-1] == turns[1:])])
    run_end = np.append(np.flatnonzero(~same)[1:], n)[np.cumsum(~same) - 1]
    ended = turns[at] == depth
    no_ends = hashlib.sha256().hexdigest()
    hashes, pieces = np.full(len(at), no_ends, object), np.full(len(at), None, object)
    for i in np.flatnonzero(ended):
        own = ids[left[i] : run_end[left[i]]]
        if open_node[i]:
            pieces[i] = [_joined(own[k : k + PIECE_IDS]) for k in range(0, len(own), PIECE_IDS)]
        else:
            hashes[i] = hashlib.sha256(_joined(own).encode()).hexdigest()

    keyed = np.flatnonzero(open_node | open_parent)
    deepest = np.zeros(n, np.int64)
    np.maximum.at(deepest, at[keyed], np.where(open_node, depth, parent_depth)[keyed])
    keys, place, known = np.full((2, len(at)), None, object), -1, []
    for i in keyed:
        if at[i] != place:
            place = at[i]
            known = _opening_keys(paths[place], deepest[place])
        keys[0, i] = known[depth[i]] if open_node[i] else None
        keys[1, i] = known[depth[i] - 1] if open_parent[i] else None

    return pd.DataFrame({
        "conv_id": smallest.of(left, right),
        "depth": depth,
        "parent_conv_id": pd.arrays.IntegerArray(smallest.of(parent_left, parent_right), depth == 0),
        "n_convs": convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": texts - once,
        "ends_sha256": hashes,
        "node": keys[0],
        "parent": keys[1],
        "part": int(rows["part"].iloc[0]),
        "ends": pieces,
    })


def _hash_of_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces ``(node, ids)`` in order to the hash of each node's joined pieces, holding one batch at a time."""
    node, digest = None, None
    for pieces in batches:
        done = []
        for key, ids in zip(pieces["node"], pieces["ids"]):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, chars`` of every conversation: its turns as digests, one after the other, and as lengths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    one = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("said"))
    if conversations is not None:
        one = one.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (
        one.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.chars").alias("chars"))
    )


def opening_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    An opening is the sequence of the first ``depth`` turns (role and text) of
    a conversation, from none to all; its members are the conversations that
    start with it. Returned per opening: ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id`` (that of the opening one turn shorter; null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (openings below or at it that none continues), ``saved_tokens`` (characters
    of text that need not be worked on again when each opening at or below it
    is worked on once) and ``ends_sha256`` (hash of the ids, joined by commas
    in ascending order, of the members that end with it).

    Turns go by number, null first; equal numbers go by the digest of the turn,
    so the result does not depend on the order of rows. Null roles and texts
    count as empty. Rows without ``conv_id`` are passed over. ``conversations``
    may list further ids (``conv_id``): those without turns are members of the
    root. Without any conversation there are no openings. Other columns are
    not read. A conversation's digests, 16 bytes a turn, are held at once; its
    texts are not.
    """
    root = workspace(spark, "opening-trie")
    paths = sorted_paths(turns, conversations).repartitionByRange("path", "conv_id")
    paths.withColumn("part", F.spark_partition_id()).write.parquet(f"{root}/paths")
    rows = spark.read.parquet(f"{root}/paths")

    in_order = Window.orderBy("part")  # one row for each range
    edges = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    found = rows.groupBy("part").cogroup(edges.groupBy("part")).applyInPandas(nodes_of_range, NODE_SCHEMA)
    found.write.parquet(f"{root}/nodes")
    nodes = spark.read.parquet(f"{root}/nodes")

    parts = nodes.where("node is not null")
    pieces = parts.select("node", "part", F.posexplode("ends").alias("piece", "ids"))
    ends = pieces.repartition("node").sortWithinPartitions("node", "part", "piece").select("node", "ids")
    ends = ends.mapInPandas(_hash_of_pieces, "node binary, ends_sha256 string")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    reaching = parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
    reaching.join(ends, "node", "left").write.parquet(f"{root}/reaching")
    reaching = spark.read.parquet(f"{root}/reaching").fillna(hashlib.sha256().hexdigest(), "ends_sha256")

    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    parents = bounded_broadcast(reaching.select(F.col("node").alias("parent"), F.col("conv_id").alias("reaching_id")))
    inner = nodes.where("node is null")
    below = inner.where("parent is not null").drop("parent_conv_id").unionByName(reaching, allowMissingColumns=True)
    below = below.join(parents, "parent", "left").withColumnRenamed("reaching_id", "parent_conv_id")
    return inner.where("parent is null").select(columns).unionByName(below.select(columns))


ship_by_value(__name__)
