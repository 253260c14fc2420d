"""Comparing all rows of a group, whatever its size, and joining what is linked.

A group is dealt out in blocks (:func:`in_blocks`), so that no task holds more than two of them. In
a task, :func:`whole_groups` puts together the rows of each pair of blocks and :func:`connected`
finds who is connected, from which :func:`components` makes the groups of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.text import saved


def different_groups(members: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """``keys, members`` and the ``aggregates`` of each group of two ids or more; of groups with the same ids only one."""
    groups = members.groupBy(*keys).agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"), *aggregates
    )
    others = [c for c in groups.columns if c not in (*keys, "members", "x", "y")]
    first = groups.where("members > 1").groupBy("members", "x", "y").agg(F.min(F.struct(*keys, *others)).alias("first"))
    return first.select("first.*", "members")


def in_blocks(rows: DataFrame, keys: Sequence[str], blocks: Column) -> DataFrame:
    """``rows`` dealt out for comparing all rows with the same ``keys``, sorted by ``keys, i, j, id``.

    A group with one block is dealt out once. With more, each row goes to every pair ``i, j`` of
    blocks with its own among them.
    """
    own, other = F.pmod(F.xxhash64("id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    rest = [c for c in rows.columns if c not in keys]
    paired = rows.select("*", own, other).select(*keys, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), *rest)
    return paired.repartition(*keys, "i", "j").sortWithinPartitions(*keys, "i", "j", "id")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows, sorted by their first ``keys`` columns, in tables that cut no group, with where groups start."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        columns = [table.column(k).to_numpy() for k in range(keys)]
        changed = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(changed):
            yield table.slice(0, changed[-1]), np.append(0, changed)
            table = table.slice(changed[-1])
        held = table
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def connected(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``member, first``: each of ``count`` things that is connected with an earlier one, and the earliest."""
    free, first = np.ones(count, bool), np.arange(count)
    for start in range(count):
        todo = [start] if free[start] else []
        free[start] = False
        while todo and free[start:].any():
            found = near(todo.pop(), free)
            free[found], first[found] = False, start
            todo.extend(found.tolist())
    member = np.flatnonzero(first != np.arange(count))
    return member, first[member]


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (columns ``a``, ``b``): the smallest id it is connected to.

    Each round points all neighbours of an id at the smallest of them, first among the larger
    ones and then among the smaller, which keeps the connections and shortens the paths; it ends
    when every id points at its root. The links are written to shared storage after each round.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(smallest, "a")
        small = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(moved.select("a", F.col("m").alias("b")))
        edges = saved(small.where("a != b").distinct(), "links")
