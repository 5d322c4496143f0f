"""Connected groups of similar rows without listing all pairs of a group."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

#: Rows of a family that are compared at once; larger families are dealt into more blocks.
BLOCK = 128


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``), component being the smallest node.

    Alternates two steps that hang each node's neighbours onto its smallest
    neighbour until nothing moves, so the number of passes grows with the
    logarithm of the longest chain. Nodes can be of any ordered type. Edges
    with a null end and self-loops link nothing.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The larger end of each edge is now ``a``: hang its neighbours and itself onto the smallest.
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        rest = edges.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(rest.unionByName(low.withColumnRenamed("m", "b")).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tree = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return tree.unionByName(tree.select(F.col("component").alias("id"), "component").distinct())


def linked(
    keyed: DataFrame,
    data: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    search: Callable[[DataFrame], DataFrame],
    percent: int,
    shared_keys: Callable[[Column], Column],
) -> DataFrame:
    """``id, component`` of rows connected by verified links.

    ``keyed`` holds distinct ``key, id, size``; two rows that can be linked share at least
    ``shared_keys(smaller size)`` keys, and the smaller size is at least ``percent`` / 100 of the larger.
    ``data`` (``id, data``) is what they are compared by. ``verify`` takes pairs ``a, b`` with
    ``a_data, b_data`` and keeps the true links.

    First every row is compared with its hub: of the smallest rows of its keys, taking rows of like size
    only, the one it meets most. This joins large groups of copies with one comparison a row. Rows with one
    hub are a family, so a key has few families however many rows hold it. All families that share enough keys and aren't yet connected throughout are then
    compared block by block, so no link is lost and no pairs are listed: ``search`` takes
    ``left, right``, arrays of up to ``BLOCK`` structs ``id, component, data``, and returns links
    ``a, b`` that connect whatever is similar across them.
    """
    def compatible(a: Column, b: Column) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    # Sizes of one class are compatible.
    sized = keyed.withColumn("class", F.floor(F.log("size") / math.log(100 / percent)))
    hubs = sized.groupBy("key", "class").agg(F.min(F.struct("id", "size")).alias("hub"))
    met = (
        sized.join(hubs, ["key", "class"])
        .where((F.col("hub.id") != F.col("id")) & compatible(F.col("hub.size"), F.col("size")))
        .groupBy(F.col("hub.id").alias("a"), F.col("id").alias("b"))
        .agg(F.count("*").alias("n"))
        .groupBy("b")
        .agg(F.max(F.struct("n", "a")).alias("best"))
        .select(F.col("best.a").alias("a"), "b")
    )
    met = saved(met, "hubs")
    side = {c: data.select(F.col("id").alias(c), F.col("data").alias(f"{c}_data")) for c in "ab"}
    near = saved(verify(met.join(side["b"], "b").join(side["a"], "a")), "links")
    labels = components(near)

    placed = (
        keyed.join(labels, "id", "left")
        .join(met.select(F.col("b").alias("id"), F.col("a").alias("family")), "id", "left")
        .select("key", "id", "size", F.coalesce("component", "id").alias("component"),
                F.coalesce("family", "id").alias("family"))
    )
    families = placed.groupBy("key", "family").agg(
        F.min("size").alias("lo"), F.max("size").alias("hi"), F.min("component").alias("c_lo"),
        F.max("component").alias("c_hi"))
    mixed = families.groupBy("key").agg(F.min("c_lo").alias("lo"), F.max("c_hi").alias("hi")).where("lo < hi")
    families = saved(families.join(mixed.select("key"), "key", "left_semi"), "families")
    one, two = (families.select("key", *(F.col(c).alias(f"{c}_{k}") for c in families.columns[1:])) for k in "ab")
    closest_a = F.least("hi_a", F.greatest("lo_a", "lo_b"))
    closest_b = F.least("hi_b", F.greatest("lo_b", "lo_a"))
    meeting = (
        one.join(two, "key")
        .where("family_a <= family_b and least(c_lo_a, c_lo_b) < greatest(c_hi_a, c_hi_b)")
        .where(compatible(closest_a, closest_b))
        .groupBy("family_a", "family_b")
        .agg(F.count("*").alias("n"), F.min(F.least("lo_a", "lo_b")).alias("size"))
        .where(F.col("n") >= shared_keys(F.col("size")))
        .select("family_a", "family_b")
    )
    meeting = saved(meeting, "meeting")
    wanted = meeting.select(F.explode(F.array("family_a", "family_b")).alias("family")).distinct()
    members = placed.select("id", "component", "family").distinct().join(wanted, "family", "left_semi")
    parts = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = (
        members.join(parts, "family").join(data, "id")
        .groupBy("family", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("id", "component", "data")).alias("rows"))
    )
    blocks = saved(blocks, "blocks")
    parts = saved(blocks.select("family", "part"), "parts")
    one, two = (parts.select(*(F.col(c).alias(f"{c}_{k}") for c in parts.columns)) for k in "ab")
    pairs = meeting.join(one, "family_a").join(two, "family_b").where("family_a < family_b or part_a <= part_b")
    for k, name in (("a", "left"), ("b", "right")):
        rows = blocks.select(F.col("family").alias(f"family_{k}"), F.col("part").alias(f"part_{k}"), F.col("rows").alias(name))
        pairs = pairs.join(rows, [f"family_{k}", f"part_{k}"])
    return components(near.unionByName(search(pairs.select("left", "right"))))
