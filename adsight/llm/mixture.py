"""Mixing sources to target weights, in DataFrame operations only.

Each source's words form a stream that is cut into blocks of fixed length.  A
source gets as many slots in the mix as its target asks for.  Every output
shard but the last has the same number of places, and draws its slots as from
an urn that holds those of all sources.  So a shard's counts of each source are
a multinomial draw, on condition that all shards together meet the targets.
Slot i of a source takes the block that a pseudorandom permutation of its block
numbers gives for i; when all blocks are used, the next pass begins.

Targets: source weights repeat a given cycle in code-point order of the
names, null last, and share `share` times all words.  No source gives more
than `most` times its own; what is over goes to the others by weight.

Words are what ASCII white space separates.  Null texts and texts without
words are never taken.  The same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.arrays import row_identity
from adsight.session import cut_lineage

BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
# Words of a source that are packed together; a larger source is packed in more parts.
PART_WORDS = 1 << 20
WEIGHTS = (3, 1, 2)
SHARE, MOST = 1.5, 2.0
WORD = r"[^\x20\x09-\x0D]+"
SPARE_TURNS = 4


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(number, source, source_size, target) for every source of (source, size)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    everything = Window.partitionBy()
    # Sources reach their limit in order of limit / weight.  Once those before one are full, `level` is the
    # others' words for each unit of weight; the first source that this leaves below its limit sets it for all.
    by_limit = Window.orderBy("full", "number")
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", place)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights) + 1))
               .withColumn("limit", F.col("source_size") * most)
               .withColumn("full", F.col("limit") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything) * share)
               .withColumn("level", (F.col("total") - before) / weight_left))
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "number", "level"))).over(everything)["level"]
    return (sources.withColumn("target", F.coalesce(F.least("limit", F.col("weight") * level), "limit"))
            .select("number", "source", "source_size", "target"))


def _turns(size: Column, *seed: Column) -> Column:
    """The keys of a pseudorandom permutation of 0 to size - 1.

    Every turn doubles the places that an index can reach; there are turns to reach all of them several times over.
    """
    return F.transform(F.sequence(F.lit(1), F.ceil(F.log2(size)).cast("int") + SPARE_TURNS), lambda turn: F.xxhash64(*seed, turn))


def _permuted(index: Column, size: Column, turns: Column) -> Column:
    """The place of `index` in the permutation: a swap-or-not shuffle."""
    def swap(at: Column, key: Column) -> Column:
        partner = F.pmod(key - at, size)
        return F.when(F.xxhash64(key, F.greatest(at, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(at)
    return F.aggregate(turns, index, swap)


def plan_mix(docs: DataFrame, *, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST, block_words: int = BLOCK_WORDS,
             seed: int = 0, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: key, size, source_size, target, taken, and for its blocks the output shards that take each.

    `shards` lists the document's blocks in order, each with one shard number
    for every time that it is taken.  `number` is the source's, `first` the
    first block's, and `skip` the number of words of that block that belong to
    documents before it.  `_row` and `_row2` identify the row by key and text.
    """
    sized = cut_lineage(docs.select(docs[key].alias("key"), docs[source].alias("source"), *row_identity(key, text),
                                    F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = cut_lineage(source_targets(sized, weights, share, most))
    known = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    part = F.pmod("_row", F.expr(f"1 + source_size div {PART_WORDS}"))
    stream = Window.partitionBy("number", "part").orderBy("_row", "_row2").rowsBetween(Window.unboundedPreceding, 0)
    packed = (known.where("size > 0").withColumn("part", part).withColumn("stop", F.sum("size").over(stream))
              .withColumn("start", F.col("stop") - F.col("size")))

    in_order = Window.partitionBy("number").orderBy("part")
    parts = (known.where("size > 0").withColumn("part", part).groupBy("number", "part", "source_size", "target").agg(F.sum("size").alias("words"))
             .withColumn("blocks", F.ceil(F.col("words") / block_words))
             .withColumn("stop_block", F.sum("blocks").over(in_order))
             .withColumn("all_blocks", F.sum("blocks").over(Window.partitionBy("number")))
             .withColumn("first_block", F.col("stop_block") - F.col("blocks")))
    parts = cut_lineage(parts)
    slots = F.round(F.col("all_blocks") * F.col("target") / F.col("source_size"))
    at = lambda block: F.floor(slots * (F.col(block) / F.col("all_blocks")))
    # One row for each source: where its slots begin among those of all sources.
    urn = (parts.groupBy("number").agg(F.max(slots).cast("long").alias("slots"))
           .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
           .withColumn("first_slot", F.sum("slots").over(Window.orderBy("number")) - F.col("slots")))
    # The parts are few rows with many slots each, so they are dealt out by number of tasks, not by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = _permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.col("deal"))
    drawn = (parts.withColumn("from", at("first_block")).withColumn("to", at("stop_block")).where(F.col("from") < F.col("to"))
             .join(urn, "number").repartition(tasks, "number", "part")
             .withColumn("deal", _turns(F.col("all_slots"), F.lit(seed))).withColumn("order", _turns(F.col("all_blocks"), F.lit(seed), F.col("number")))
             .select("number", "all_blocks", "first_slot", "all_slots", "deal", "order", F.explode(F.sequence("from", F.col("to") - 1)).alias("slot"))
             .withColumn("shard", F.floor(place / SHARD_BLOCKS))
             .withColumn("block", _permuted(F.col("slot") % F.col("all_blocks"), F.col("all_blocks"), F.col("order"))))
    taken = drawn.groupBy("number", "block").agg(F.sort_array(F.collect_list("shard")).alias("takers"))

    words = F.lit(block_words)
    own = F.col("block") - F.col("first_block")
    pieces = (packed.join(parts.select("number", "part", "first_block"), ["number", "part"])
              .select("*", F.explode(F.sequence(F.expr(f"first_block + start div {block_words}"), F.expr(f"first_block + (stop - 1) div {block_words}"))).alias("block"))
              .withColumn("words", F.least("stop", (own + 1) * words) - F.greatest("start", own * words)))
    takers = F.coalesce("takers", F.array().cast("array<bigint>"))
    # Both sides grow with the corpus.  Spark's estimate from before the explodes would have it broadcast one.
    planned = (pieces.join(taken.hint("merge"), ["number", "block"], "left")
               .groupBy("number", "part", "start", "key", "_row", "_row2", "size", "source_size", "target")
               .agg(F.sum(F.col("words") * F.size(takers)).alias("taken"), F.sort_array(F.collect_list(F.struct("block", takers.alias("takers")))).alias("blocks")))
    columns = ["key", "_row", "_row2", "size", "source_size", "target", "number"]
    zero = F.lit(0).cast("long")
    empty = known.where("size = 0").select(*columns, zero.alias("taken"), zero.alias("first"), zero.alias("skip"), F.array().cast("array<array<bigint>>").alias("shards"))
    return (planned.select(*columns, "taken", F.col("blocks")[0]["block"].alias("first"), (F.col("start") % block_words).alias("skip"), F.col("blocks.takers").alias("shards"))
            .unionByName(empty).withColumnRenamed("key", key))


def mixed_documents(docs: DataFrame, *, block_words: int = BLOCK_WORDS, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix as documents, all columns: for each pass that takes a document, a row with the words it takes.

    A pass that takes all of a document leaves its text as it is.
    """
    plan = (plan_mix(docs, block_words=block_words, key=key, text=text, **options).where("taken > 0")
            .select("_row", "_row2", F.col("skip").alias("_skip"), F.transform("shards", F.size).alias("_times")))
    # Rows that repeat have a plan each, so their text is joined once to all of these.
    texts = docs.select("*", *row_identity(key, text)).dropDuplicates(["_row", "_row2"])
    passes = texts.join(plan.hint("merge"), ["_row", "_row2"]).withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max("_times"))))
    block = lambda i: ((F.col("_skip") + i - (F.col("_skip") + i) % block_words) / block_words + 1).cast("int")
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    some = F.array_join(F.filter(words, lambda word, i: F.element_at("_times", block(i)) >= F.col("_pass")), "")
    return passes.withColumn(text, F.when(F.array_min("_times") >= F.col("_pass"), F.col(text)).otherwise(some)).select(*docs.columns)


def mixed_blocks(docs: DataFrame, *, block_words: int = BLOCK_WORDS, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as it is laid out: (shard, source, block, copy, text), one row for each block of words that a shard takes.

    A block holds `block_words` words, also of several documents; only the last
    of a part of a source may hold fewer.  `copy` counts the times it is taken.
    """
    plan = (plan_mix(docs, block_words=block_words, key=key, text=text, source=source, **options).where("taken > 0")
            .select("_row", "_row2", "number", "first", "skip", "shards"))
    texts = docs.select(docs[source].alias("source"), docs[text].alias("text"), *row_identity(key, text)).dropDuplicates(["_row", "_row2"])
    start = lambda i: F.greatest(i * block_words - F.col("skip"), F.lit(0))
    piece = lambda words, i: F.array_join(F.slice(words, (start(i) + 1).cast("int"), (start(i + 1) - start(i)).cast("int")), " ")
    cut = lambda words: F.transform("shards", lambda takers, i: F.struct((F.col("first") + i).alias("block"), takers.alias("takers"), piece(words, i).alias("text")))
    # The words are an array's only element, so that they are split once and not for each block.
    pieces = F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), cut)[0]
    # A document that starts within a block comes after those that fill its beginning.
    rows = (texts.join(plan.hint("merge"), ["_row", "_row2"]).select("source", "number", "first", "skip", F.inline(pieces))
            .withColumn("at", F.when(F.col("block") == F.col("first"), F.col("skip")).otherwise(0))
            .select("source", "number", "block", "at", "text", F.posexplode("takers").alias("copy", "shard")))
    return (rows.groupBy("shard", "source", "number", "block", "copy").agg(F.sort_array(F.collect_list(F.struct("at", "text"))).alias("pieces"))
            .select("shard", "source", "block", "copy", F.array_join("pieces.text", " ").alias("text")))
