"""IDs that alone hold a person together.

IDs of one event are all linked to each other.  An ID is a bridge if its person falls
apart without it, that is, if it lies in several blocks: parts of the graph that no
single ID can split.

A breadth-first tree is grown from the best-linked ID of each person.  An edge beside
the tree closes a cycle, and all tree edges on a cycle are in one block, so the blocks are
connected components of tree edges.  What hangs below an ID in another block than
its own link upwards is cut off without it.

Each ID keeps its path from the root, so the work grows with the number of links times the
longest path.  IDs that very many devices share are roots, which keeps paths short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.ids import all_user_ids
from adsight.operators.components import connected_components
from adsight.operators.identity import identity_components
from adsight.schema import ID_COLUMNS
from adsight.session import stored, unbroadcast


def _stored(df: DataFrame) -> DataFrame:
    return unbroadcast(stored(df))


def _tree(links: DataFrame, people: DataFrame) -> DataFrame:
    """(id, path): every linked ID with the IDs from its person's root to itself."""
    roots = (links.groupBy("a").agg(F.count("*").alias("degree")).join(people, F.col("a") == F.col("id"))
             .groupBy("person_id").agg(F.max(F.struct("degree", "a"))["a"].alias("id")))
    level = _stored(roots.select("id", F.array("id").alias("path")))
    levels = [level]
    while not level.isEmpty():
        met = level.join(links, F.col("id") == F.col("a")).groupBy("b").agg(F.min("path").alias("path"))
        # A neighbour is one level up, on the same level, or new.
        seen = reduce(DataFrame.unionByName, levels[-2:]).select(F.col("id").alias("b"))
        level = _stored(met.join(seen, "b", "left_anti").select(F.col("b").alias("id"), F.concat("path", F.array("b")).alias("path")))
        levels.append(level)
    return _stored(reduce(DataFrame.unionByName, levels))


def bridge_ids(events: DataFrame) -> DataFrame:
    """(user_id, person_id, parts, cut_off) for each ID without which its person's other IDs form several groups.

    `parts` is the number of groups, and `cut_off` the number of IDs outside the largest.
    """
    events = events.select(*[name for name, _ in ID_COLUMNS])
    # Numbered once and stored, so that numbers stand for IDs from here on.
    people = _stored(identity_components(events).withColumn("id", F.monotonically_increasing_id()))
    together = _stored(events.select(all_user_ids().alias("ids")).where(F.size("ids") > 1).distinct())
    # A person whose IDs all occur in one event has no bridge.
    widest = together.select(F.get("ids", 0).alias("user_id"), F.size("ids").alias("n")).join(people, "user_id").groupBy("person_id").agg(F.max("n").alias("widest"))
    open_ = _stored(people.groupBy("person_id").agg(F.count("*").alias("n")).join(widest, "person_id").where("n > widest").select("person_id", "n"))
    people = _stored(people.join(open_, "person_id"))
    number = lambda name: people.select(F.col("user_id").alias(f"_{name}"), F.col("id").alias(name))
    pairs = together.select(F.explode("ids").alias("_a"), "ids").select("_a", F.explode("ids").alias("_b")).where("_a <> _b").distinct()
    links = _stored(pairs.join(number("a"), "_a").join(number("b"), "_b").select("a", "b"))
    tree = _tree(links, people)

    up = F.get("path", F.size("path") - 2)
    way = lambda name: tree.select(F.col("id").alias(name), F.col("path").alias(f"path_{name}"), up.alias(f"up_{name}"))
    beside = (links.where("a < b").join(way("a"), "a").join(way("b"), "b")
              .where(~F.coalesce(F.col("up_a") == F.col("b"), F.lit(False)) & ~F.coalesce(F.col("up_b") == F.col("a"), F.lit(False))))
    # Paths agree down to the last common ID, which is not on the cycle's tree edges.
    common = F.size(F.filter(F.zip_with("path_a", "path_b", lambda x, y: x.eqNullSafe(y)), lambda same: same))
    below = lambda path: F.slice(path, common + 1, F.size(path))
    cycles = beside.select(F.concat(below("path_a"), below("path_b")).alias("cycle")).distinct()
    ties = cycles.select(F.get("cycle", 0).alias("src"), F.explode("cycle").alias("dst")).distinct()
    hanging = tree.where(F.size("path") > 1)
    blocks = _stored(connected_components(hanging.select("id"), ties).withColumnRenamed("component", "block"))

    sizes = tree.select(F.explode("path").alias("id")).groupBy("id").agg(F.count("*").alias("size"))
    branches = (hanging.select("id", up.alias("top")).join(blocks, "id").join(sizes, "id").groupBy("top", "block").agg(F.sum("size").alias("size"))
                .join(blocks.select(F.col("id").alias("top"), F.col("block").alias("own")), "top", "left").where(~F.col("block").eqNullSafe(F.col("own"))))
    cut = branches.groupBy(F.col("top").alias("id")).agg(F.count("*").alias("under"), F.sum("size").alias("ids"), F.max("size").alias("largest"))
    rest = F.col("n") - 1 - F.col("ids")
    return (people.join(cut, "id").select("user_id", "person_id", (F.col("under") + (rest > 0).cast("long")).alias("parts"),
                                          (F.col("n") - 1 - F.greatest(F.col("largest"), rest)).alias("cut_off")).where("parts > 1"))
