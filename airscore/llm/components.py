"""Group near-duplicates: linked items, checked exactly, joined into components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airscore.llm.storage import saved, scratch_folder

# Up to this size, a bucket's members are joined pair by pair.
PAIRED_MEMBERS = 64


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find over links (a, b): (node, component) of every linked node.

    The component is its smallest node. Each round points every node to its
    smallest neighbour, follows the pointers to their ends, and contracts the
    graph to what still links two different ends; stars take one round.
    """
    with scratch_folder(links.sparkSession) as folder:
        return saved(_contract(links, folder))


def _contract(links: DataFrame, folder: str) -> DataFrame:
    links = saved(links.where("a != b").select("a", "b").distinct(), folder)
    labels = None
    while True:
        both = links.union(links.select("b", "a"))
        parents = saved(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.col("a")).alias("parent")), folder)
        while True:
            jumped = saved(parents.alias("p").join(parents.alias("q"), F.col("p.parent") == F.col("q.node"))
                           .select("p.node", "q.parent",
                                   (F.col("p.parent") != F.col("q.parent")).alias("moved")), folder)
            parents = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = saved(labels.join(parents.withColumnRenamed("node", "component"),
                                       "component", "left")
                           .select("node", F.coalesce("parent", "component").alias("component")), folder)
        ends = parents.withColumnRenamed("parent", "end")
        links = saved(links.join(ends.withColumnRenamed("node", "a"), "a")
                      .select(F.col("end").alias("x"), "b")
                      .join(ends.withColumnRenamed("node", "b"), "b")
                      .select(F.col("x").alias("a"), F.col("end").alias("b"))
                      .where("a != b").distinct(), folder)
        if links.isEmpty():
            return labels


def near_components(members: DataFrame, load_sets: Callable[[DataFrame], DataFrame],
                    similar: Callable[[DataFrame], DataFrame],
                    compare_large: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                    percent: int = 80) -> DataFrame:
    """Components of similar items: (node, component) for every item with a similar one.

    ``members`` holds (node, size, buckets): distinct items, the size of their
    sets, and the bucket keys that similar items are likely to share. It is read
    twice, so it should be a written table. ``load_sets`` gives (node, items), the
    sets or what they are made from, for a table of nodes; ``similar`` keeps those
    rows of (a, b, items_a, items_b) whose sets share at least ``percent`` of their union.

    Every member of a bucket is first compared with the bucket's smallest
    node, which settles large groups of copies in linear work. Only members
    that then still lie in different components are compared with each other.
    In buckets of over ``PAIRED_MEMBERS``, ``compare_large`` does this where
    given: it takes (bucket, node, component, n, total), with the bucket's
    number of members and sum of sizes, and the sets, and returns links (a, b)
    that connect what is similar.
    """
    with scratch_folder(members.sparkSession) as folder:
        keys = members.select("node", "size", F.explode("buckets").alias("bucket"))
        # Most keys belong to one item. Those shared are written first, so that a small table of them is broadcast.
        heads = saved(keys.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), folder)
        shared = saved(keys.join(heads, "bucket"), folder)
        star = saved(shared.where("node != head").select(F.col("node").alias("a"), F.col("head").alias("b"))
                     .distinct(), folder)
        nodes = saved(star.select(F.col("a").alias("node")).union(star.select("b")).distinct(), folder)
        sets = saved(load_sets(nodes), folder)

        def checked(pairs: DataFrame) -> DataFrame:
            return similar(pairs.join(sets.toDF("a", "items_a"), "a").join(sets.toDF("b", "items_b"), "b")
                           ).select("a", "b")

        links = saved(checked(star), folder)
        found = connected_components(links)
        labelled = shared.join(found, "node", "left").select(
            "bucket", "node", "size", F.coalesce("component", "node").alias("component"))
        mixed = labelled.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.count("*").alias("n"), F.sum("size").alias("total")).where("low < high").drop("low", "high")
        open_keys = saved(labelled.join(mixed, "bucket"), folder)
        paired = open_keys if compare_large is None else open_keys.where(F.col("n") <= PAIRED_MEMBERS)
        one, other = paired.alias("x"), paired.alias("y")
        rest = (one.join(other, F.col("x.bucket") == F.col("y.bucket"))
                .where("x.component < y.component")
                .where((F.col("x.size") * 100 >= F.col("y.size") * percent)
                       & (F.col("y.size") * 100 >= F.col("x.size") * percent))
                .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
                .distinct().join(star, ["a", "b"], "left_anti"))
        more = checked(rest)
        if compare_large is not None:
            more = more.union(compare_large(open_keys.where(F.col("n") > PAIRED_MEMBERS), sets))
        more = saved(more, folder)
        return found if more.isEmpty() else connected_components(links.union(more))
