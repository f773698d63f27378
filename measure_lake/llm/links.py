"""Groups of linked items: candidates from shared buckets, checked links, connected components.

Items that share a bucket are candidates. Comparing all pairs of a bucket would
grow with the square of its size, so each item is first checked against one item
of each bucket only; that joins most items of a group of copies. Then pairs that
share a bucket but not yet a component are checked, so no link between two
components is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from measure_lake.llm.tidy import checkpointed, run_tidily


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); component is the smallest id that can be reached.

    In turn, each id links its larger neighbours, then its smaller ones, to the
    smallest id around it, until nothing changes. Every step ends in a
    checkpoint, so lost executors cost no more than one step.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = checkpointed(edges)
    state = None
    while (now := run_tidily(edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(20,0)"))), lambda d: d.first())) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = checkpointed(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows (key, id) of buckets that hold several ids, with the first id of each."""
    several = buckets.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("key", "first")
    return checkpointed(buckets.join(several, "key"))


def link_buckets(
    shared: DataFrame,
    check: Callable[[DataFrame], DataFrame],
    facts: DataFrame | None = None,
    may_link: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """(id, component) for the items that have a link.

    shared: what shared_buckets returns. check: keeps, of candidate pairs
    (a, b), those that are links. may_link: a cheap condition on the facts
    (id, fact) of two items that links meet; facts and may_link go together.
    """
    to_first = shared.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    if facts is not None:
        a_facts, b_facts = (facts.select(F.col("id").alias(name), F.col("fact").alias(f"{name}_fact")) for name in "ab")
        to_first = to_first.join(a_facts, "a").join(b_facts, "b").where(may_link(F.col("a_fact"), F.col("b_fact"))).select("a", "b")
    near_first = checkpointed(check(to_first))
    found = connected_components(near_first)

    placed = shared.select("key", "id").join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")).where("n > 1").select("key", "main")
    mixed = placed.join(main, "key")
    keys = mixed.groupBy("id").agg(F.collect_list("key").alias("keys"))
    mixed = mixed.select("*", F.lit(None).alias("fact"), F.lit(None).alias("keys")) if facts is None else mixed.join(facts.join(keys, "id"), "id")
    outside = mixed.where("component != main").select("key", F.col("id").alias("a"), F.col("component").alias("a_component"), F.col("fact").alias("a_fact"), F.col("keys").alias("a_keys"), "main")
    inside = mixed.select("key", F.col("id").alias("b"), F.col("component").alias("b_component"), F.col("fact").alias("b_fact"), F.col("keys").alias("b_keys"))
    apart = (F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("main")) | (F.col("a") < F.col("b")))
    if facts is not None:
        # A pair that shares several buckets is made in one of them.
        apart &= may_link(F.col("a_fact"), F.col("b_fact")) & (F.array_min(F.array_intersect("a_keys", "b_keys")) == outside["key"])
    rest = outside.join(inside, (outside["key"] == inside["key"]) & apart).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = check(rest.distinct() if facts is None else rest)

    # Links between components join whole components, so only these few are followed again.
    a_found, b_found = (found.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component")) for name in "ab")
    across = across.join(a_found, "a", "left").join(b_found, "b", "left").select("a", "b", F.coalesce("a_component", "a").alias("a_component"), F.coalesce("b_component", "b").alias("b_component"))
    across = checkpointed(across)
    joined = connected_components(across.select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    ends = [across.select(F.col(name).alias("id"), F.col(f"{name}_component").alias("component")) for name in "ab"]
    members = found.unionByName(ends[0]).unionByName(ends[1]).distinct()
    return members.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))
