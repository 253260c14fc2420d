"""Merkle manifest of a dataset: one root that pins every row, and what proves each row against it.

A row's leaf is the digest of its fields. The rows of each source form a tree in the order of their
ids: every :data:`FANOUT` neighbours hash to their parent until one node is left, the source's
subroot. The subroots, in the order of the sources, form one more tree, whose top is the root.

Every node is labelled with the interval of leaf positions that it covers. A node's parent is then
the node of the next level whose interval contains its own, found by a join on the interval's bucket
of that level, and its siblings are what is left of the parent's interval without its own. So no join or group
is larger than one node's children, however many rows a source has.

The digests on the way to the root are attached from the top down, as each node hands its own way on to its
children. A row whose fields as received differ from those recorded folds to another root.

Missing values: a NULL field has a leaf entry of its own. NULL sources form one tree, which comes
first, and NULL ids come first in theirs. Rows that repeat an id are leaves of their own, in the
order of their digests. Of an empty table nothing is returned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemarts.llm.text import saved

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(fields: Sequence[str]) -> Column:
    """Digest of a row's fields, each with its length so that no two rows read the same."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def positioned(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``lo`` and ``hi``, the interval of a row's position in its ``tree``, and the tree's size ``n``.

    Rows are sorted over all tasks, so a large tree fills many of them; only the counts of each task
    are added up per tree.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(ordered.withColumn("at", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("part", F.shiftrightunsigned("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree",
        "part",
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"),
    )
    found = placed.join(runs, ["tree", "part"]).withColumn("lo", F.col("at") + F.col("shift"))
    return found.withColumn("hi", F.col("lo") + 1).drop("at", "part", "shift")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first; those above also hold their ``children``."""
    found, width = [leaves], 1
    most = leaves.agg(F.max("n")).first()[0] or 0
    while width < most:
        below = found[-1].where(F.col("n") > width)
        width *= FANOUT
        nodes = below.groupBy("tree", F.expr(f"lo div {width}").alias("bucket"), "n").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")
        )
        found.append(saved(nodes.withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256)), "nodes"))
    return found


def tops(nodes: Sequence[DataFrame]) -> DataFrame:
    """``tree, digest``: the last node of every tree."""
    found = [level.where(F.col("n") <= FANOUT**k).where(F.col("n") > FANOUT**k // FANOUT) for k, level in enumerate(nodes)]
    out = found[0].select("tree", "digest")
    for level in found[1:]:
        out = out.unionByName(level.select("tree", "digest"))
    return out


def digests(children: str, within: str) -> Column:
    return F.expr(f"array_join(transform(filter({children}, c -> {within}), c -> c.digest), '')")


def with_ways(nodes: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``way``: for each level up to the root, the digests ``left`` and ``right`` of the node.

    ``above`` has one row per tree with the way of its last node; its other columns are handed on.
    """
    kept = [c for c in above.columns if c != "tree"]
    parents = None
    for k in range(len(nodes) - 1, -1, -1):
        last = nodes[k].where(F.col("n") <= FANOUT**k).join(above, "tree")
        if parents is None:
            parents = last
            continue
        upper = parents.select(
            "tree", F.expr(f"lo div {FANOUT ** (k + 1)}").alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
            F.col("children").alias("family"), *kept,
        )
        inner = nodes[k].where(F.col("n") > FANOUT**k).withColumn("bucket", F.expr(f"lo div {FANOUT ** (k + 1)}"))
        inside = inner.join(upper, ["tree", "bucket"]).where("`from` <= lo and hi <= to")
        step = F.struct(digests("family", "c.hi <= lo").alias("left"), digests("family", "c.lo >= hi").alias("right"))
        parents = inside.withColumn("way", F.concat(F.array(step), "way")).select(*last.columns).unionByName(last)
    return parents


def manifest(
    documents: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    fields: Sequence[str] = FIELDS,
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, leaf, subroot, root, way, proof, folded_root, verified``.

    ``proof`` is the digest of all siblings on the way to the root. ``received`` names, for fields
    that were read again elsewhere, the columns with those values; ``folded_root`` is the root that
    they lead to and ``verified`` tells whether it is the recorded one.
    """
    again = [(received or {}).get(f, f) for f in fields]
    name = F.col(source).cast("string")
    leaves = documents.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.col(doc_id).alias("id"),
        leaf(fields).alias("digest"),
        leaf(again).alias("received"),
    )
    rows = levels(positioned(saved(leaves, "digests"), ["id", "digest"]))
    subroots = tops(rows).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = levels(positioned(subroots, ["name"]))
    no_way = F.expr("cast(array() as array<struct<left string, right string>>)")
    top = tops(sources).select("tree", F.col("digest").alias("root"), no_way.alias("way"))
    above = saved(
        with_ways(sources, top).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "way"), "sources"
    )
    folded = F.aggregate("way", F.col("received"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    found = with_ways(rows, above).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "way",
        F.sha2(F.expr("array_join(transform(way, s -> concat(s.left, s.right)), '')"), 256).alias("proof"),
        folded.alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
