"""Exact Jaccard links inside candidate groups, without comparing all pairs of a large group.

Many small groups are compared at once, each of their members with all others. A larger
group is settled around pivots. One pass over the postings of a pivot's shingles
gives its exact similarity to every member; members linked to it join its cluster. Two
clusters can only be linked if their pivots are within three link distances
(Jaccard distance is a metric), so only such clusters are looked at member by
member. A tight group of copies is thus settled by one pass, and no link is lost.

Groups whose texts exceed a byte bound are dealt into blocks that all hold the group's
first member. What does not link to that member is then compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.text import CACHED_BYTES, Chunk, chunks, distinct, mix, sorted_within
from wxstar.operators.components import connected_components
from wxstar.session import materialize

_FEW = 32  # members of a group that are compared one against all; their numbers take five bits

# Gives the hashes of each row's shingles as (row offsets, hashes); a row may repeat them.
Shingler = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]


def linked_components(
    members: DataFrame, percent: int, shingler: Shingler, group_bytes: int = 24 << 20
) -> DataFrame:
    """(group, id, text) to (node, component) by links of at least ``percent`` similarity.

    Only members of one group are compared. Members without a link are absent.
    """
    members = materialize(members, "members")
    share = F.ceil(F.sum(F.octet_length("text")) / group_bytes).alias("blocks")
    large = members.groupBy("group").agg(F.min("id").alias("first"), share).where("blocks > 1")
    if large.isEmpty():
        return connected_components(_links(members.withColumn("block", F.lit(0)), percent, shingler))
    large = materialize(large, "large-groups")
    dealt = members.join(large, "group", "left").withColumn(
        "block", F.coalesce(F.pmod(F.xxhash64("id"), "blocks"), F.lit(0))
    )
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    firsts = dealt.where("id = first").withColumn("block", blocks)
    dealt = dealt.where("first is null or id <> first").unionByName(firsts)
    links = materialize(_links(dealt, percent, shingler), "links")
    settled = links.select(F.col("a").alias("id"), F.col("b").alias("first")).distinct()
    apart = dealt.where("id <> first").join(settled, ["id", "first"], "left_anti")
    apart = materialize(apart.select("group", "id", "text", "blocks"), "apart")
    queries = apart.groupBy("group").agg(share.alias("query_blocks"))
    asked = apart.join(queries, "group").withColumn(
        "query", F.pmod(F.xxhash64("id", F.lit(1)), "query_blocks")
    )
    pair = F.concat_ws(":", "block", "query").alias("block")
    everywhere = asked.withColumn("block", blocks).select("group", "id", "text", pair)
    rest = dealt.join(queries, "group").withColumn(
        "query", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_blocks") - 1))
    )
    rounds = everywhere.unionByName(rest.select("group", "id", "text", pair)).distinct()
    return connected_components(links.unionByName(_links(rounds, percent, shingler)))


def _links(rows: DataFrame, percent: int, shingler: Shingler) -> DataFrame:
    """Rows of (group, block) to edges (a, b) from each member to the first of its class."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, ids, offsets, values in whole_groups(batches, shingler):
            label = exact_classes(key, offsets, values, percent)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([ids.take(moved), ids.take(label[moved])], ["a", "b"])

    keyed = rows.select(F.xxhash64("group", "block").alias("key"), "id", "text")
    return keyed.repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        run, "a bigint, b bigint"
    )


def whole_groups(
    batches: Iterable[pa.RecordBatch], shingler: Shingler, max_values: int = CACHED_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Shingles of sorted rows, cut only between keys: (key, id, row offsets, values)."""
    keys, ids, sizes, values, held = [], [], [], [], 0

    def give() -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.concatenate(keys), pa.concat_arrays(ids), offsets, np.concatenate(values)

    for chunk in chunks(batches, max_bytes=max_values):
        key = chunk.column("key").to_numpy(zero_copy_only=False)
        offsets, shingle = shingler(chunk)
        cut = int(np.argmax(key != keys[-1][-1])) if keys and key[-1] != keys[-1][-1] else 0
        if held >= max_values and keys and key[-1] != keys[-1][-1]:
            if cut:
                keys.append(key[:cut])
                ids.append(chunk.column("id").slice(0, cut))
                sizes.append(np.diff(offsets[: cut + 1]))
                values.append(shingle[: offsets[cut]])
            yield give()
            keys, ids, sizes, values, held = [], [], [], [], 0
        else:
            cut = 0
        keys.append(key[cut:])
        ids.append(chunk.column("id").slice(cut))
        sizes.append(np.diff(offsets[cut:]))
        values.append(shingle[offsets[cut] :])
        held += len(values[-1])
    if keys:
        yield give()


def exact_classes(
    key: np.ndarray, offsets: np.ndarray, values: np.ndarray, percent: int
) -> np.ndarray:
    """For each row the first row of its class: rows of one key joined by chains of links.

    Rows of one key are adjacent. A row's shingles may repeat and come in any order.
    ``percent`` must be above 66, so that clusters within reach of a link share a shingle.
    """
    n, size = len(key), np.diff(offsets)
    start = np.flatnonzero(np.append(np.ones(min(n, 1), bool), key[1:] != key[:-1]))
    members = np.diff(np.append(start, n))
    few, label = np.repeat(members <= _FEW, members), np.arange(n)
    for chosen, many, classes in (
        (few, members[members <= _FEW], _few_classes), (~few, members[members > _FEW], _many_classes)
    ):
        if len(many):
            rows = np.flatnonzero(chosen)
            held = values if len(rows) == n else values[np.repeat(chosen, size)]
            label[rows] = rows[classes(many, size[rows], held, percent)]
    return label


def _few_classes(members: np.ndarray, size: np.ndarray, values: np.ndarray, percent: int) -> np.ndarray:
    """Classes in groups of at most ``_FEW`` members, which are all compared with one another.

    The last bits of a shingle's hash make room for the member that holds it, so one sort
    per group drops repeats and brings the holders of a shingle together.
    """
    n, start = len(size), np.cumsum(members) - members
    head, sizes = np.repeat(start, members), np.add.reduceat(size, start)
    tagged = values & ~np.uint64(_FEW - 1)
    tagged |= np.repeat((np.arange(n) - head).astype(np.uint64), size)
    tagged, first = sorted_within(sizes, tagged), np.repeat(start, sizes)
    change = tagged[1:] ^ tagged[:-1]
    fresh, again = np.ones(len(tagged) + 1, bool), np.zeros(len(tagged), bool)
    fresh[1:-1], again[1:] = change >= np.uint64(_FEW), change == 0
    fresh[np.cumsum(sizes)] = True
    again &= ~fresh[:-1]
    member = (tagged[again] & np.uint64(_FEW - 1)).astype(np.int64)
    size = size - np.bincount(first[again] + member, minlength=n)
    common = np.flatnonzero(~(fresh[:-1] & fresh[1:] | again))
    if not len(common):
        return np.arange(n)
    member, begin = (tagged[common] & np.uint64(_FEW - 1)).astype(np.int64), np.flatnonzero(fresh[common])
    row = first[common] + member
    # Each shared shingle says in bits who holds it.
    held = np.bitwise_or.reduceat(np.uint32(1) << member.astype(np.uint32), begin)
    held = np.repeat(held, np.diff(np.append(begin, len(row))))
    links, many = [], np.repeat(members, members)
    for k in range(max(int(members.max()) - 1, 1)):
        shared = np.bincount(row[(held >> np.uint32(k) & np.uint32(1)).astype(bool)], minlength=n)
        at = np.flatnonzero(shared)
        against = head[at] + k
        linked = (100 * shared[at] >= percent * (size[at] + size[against] - shared[at])) & (at != against)
        links.append(np.stack([against[linked], at[linked]]))
        if k == 0:  # groups that are all like their first member are settled
            many = many * (np.bincount(against[linked], minlength=n)[head] < many - 1)
        wide = many[row] > k + 2
        row, held = row[wide], held[wide]
    return _first_of_class(*np.concatenate(links, axis=1), n)


def _first_of_class(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least of the rows that links (a, b) connect each row with."""
    label = np.arange(n)
    while True:
        least, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _many_classes(members: np.ndarray, size: np.ndarray, values: np.ndarray, percent: int) -> np.ndarray:
    """Classes in groups of any size, settled around pivots."""
    n = len(size)
    offsets, values = distinct(np.repeat(np.arange(n), size), values, n)
    size = np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    scoped = values ^ mix(np.repeat(np.arange(1, len(members) + 1, dtype=np.uint64), members))[row]
    order = np.argsort(scoped)
    ranked = scoped[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    begin = np.flatnonzero(fresh)
    length = np.diff(np.append(begin, len(ranked)))
    posting = np.empty(len(ranked), np.int64)
    posting[order] = np.cumsum(fresh) - 1
    owner = row[order]
    parent = np.arange(n)
    start, together = np.repeat(np.cumsum(members) - members, members), np.repeat(members, members)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def similar(i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows that share a shingle with row i, the shared shingles and the united ones."""
        lists = posting[offsets[i] : offsets[i + 1]]
        lists = lists[length[lists] > 1]
        if not len(lists):
            return np.array([i]), size[i : i + 1], size[i : i + 1]
        many = length[lists]
        at = np.repeat(begin[lists] - np.cumsum(many) + many, many) + np.arange(many.sum())
        if len(at) < together[i]:
            other, shared = np.unique(owner[at], return_counts=True)
        else:
            shared = np.bincount(owner[at] - start[i])
            other = np.flatnonzero(shared)
            shared, other = shared[other], other + start[i]
        # A shingle that no other row has is only missing from the count with itself.
        shared[np.searchsorted(other, i)] = size[i]
        return other, shared, size[i] + size[other] - shared

    def join(i: int, others: np.ndarray) -> None:
        for other in np.unique(parent[others]):
            a, b = root(i), root(int(other))
            parent[max(a, b)] = min(a, b)

    # Postings hold rows of one key only, so all groups can be settled in one sweep.
    free, pivot = size > 0, np.zeros(n, bool)
    clusters, near = {}, []
    for i in map(int, np.flatnonzero(free)):
        if free[i]:
            other, shared, united = similar(i)
            linked = other[100 * shared >= percent * united]
            close = other[pivot[other] & (100 * shared >= (3 * percent - 200) * united)]
            near.extend((i, int(c)) for c in close)
            clusters[i] = linked[free[linked]]
            free[linked] = False
            pivot[i] = True
            join(i, linked)
    looked = set(clusters)
    for a, b in near:
        if root(a) != root(b):
            for i in map(int, min(clusters[a], clusters[b], key=len)):
                if i not in looked:
                    looked.add(i)
                    other, shared, united = similar(i)
                    join(i, other[100 * shared >= percent * united])
    return np.array([root(i) for i in range(n)], dtype=np.int64)
