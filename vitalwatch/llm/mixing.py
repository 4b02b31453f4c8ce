"""Mix sources to target weights by pivotal rounding of fractional copies.

Every document of a source should be taken ``target / source size`` times. The whole part is taken
outright. The fractions are settled in pairs: words move at random from one document's fraction to
the other's until one of them is 0 or 1, which keeps the pair's expected words exactly. Groups of
documents settle all but one of their fractions, and the documents left over meet again in the next
level of a reduction tree, so a source's total misses its target by less than one document.

Everything runs on DataFrame functions. Random draws are hashes of document ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwatch.llm.workspace import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"

#: Documents that settle their fractions together, on average, at each level of the tree.
GROUP = 48

_ITEM = "struct<size: bigint, id: bigint, part: double>"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take from each source: (source, source_size, documents, target).

    ``weights`` are dealt to the sources in code-point order, null last, over and over. Together the
    sources give ``share`` times all words, in proportion to weight; a source gives at most ``most``
    times its own words, and what it can't give is dealt to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    # Sources fill up in order of limit / weight. Taking the first k as full gives a level of words
    # per weight for the rest; the right k is the one whose level is highest.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    limited = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", (share * F.sum("source_size").over(everything) - before) / still)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "documents", target.cast("double").alias("target"))


def _draw(*ids: Column) -> Column:
    """A number in [0, 1) that depends only on ``ids``."""
    return F.pmod(F.xxhash64(*ids), F.lit(1 << 40)) / float(1 << 40)


def _settle(state: Column, item: Column) -> Column:
    """Move words between the open document and the next until one of the two is 0 or 1."""
    a, b = state["open"], item
    words = a["size"] * a["part"] + b["size"] * b["part"]
    a_high = F.least(F.lit(1.0), words / a["size"])
    b_high = F.least(F.lit(1.0), words / b["size"])
    a_low = F.greatest(F.lit(0.0), (words - b["size"] * b_high) / a["size"])
    b_low = F.greatest(F.lit(0.0), (words - a["size"] * a_high) / b["size"])
    # The chance of raising a that leaves a's expected part, and so b's, as it is.
    raise_a = _draw(a["id"], b["id"], F.lit("pair")) * (a_high - a_low) < a["part"] - a_low

    def item_of(x: Column, part: Column) -> Column:
        return F.struct(x["size"].alias("size"), x["id"].alias("id"), part.alias("part"))

    def outcome(a_part: Column, b_part: Column, a_done: Column) -> Column:
        one, other = item_of(a, a_part), item_of(b, b_part)
        return F.struct(
            F.when(a_done, other).otherwise(one).alias("open"),
            F.concat(state["done"], F.array(F.when(a_done, one).otherwise(other))).alias("done"),
        )

    raised = outcome(a_high, b_low, a_high >= 1.0)
    lowered = outcome(a_low, b_high, b_high < 1.0)
    return F.when(state["open"].isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(
        F.when(raise_a, raised).otherwise(lowered)
    )


def round_parts(items: DataFrame, largest: int) -> DataFrame:
    """Settle every fraction of ``items`` (source, id, size, part) as 0 or 1: (source, id, extra).

    ``largest`` is the number of items of the largest source; it sets the height of the tree.
    """
    settled, level = None, 0
    while True:
        groups = -(-largest // GROUP)
        start = F.struct(F.lit(None).cast(_ITEM).alias("open"), F.array().cast(f"array<{_ITEM}>").alias("done"))
        tree = stored(
            items.groupBy("source", F.pmod(F.xxhash64("id", F.lit(level)), F.lit(groups)).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "id", "part")), asc=False).alias("items"))
            .select("source", F.aggregate("items", start, _settle).alias("state")),
            "mixing-level",
        )
        done = tree.select("source", F.inline("state.done"))
        settled = done if settled is None else settled.unionByName(done)
        items = tree.select("source", "state.open.*")
        if groups == 1:
            # One document a source is left; taking the nearer whole number misses by half of it at most.
            settled = settled.unionByName(items)
            return settled.select("source", "id", F.round("part").cast("int").alias("extra"))
        largest, level = groups, level + 1


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often to take each document: (doc_id, source, size, source_size, target, copies).

    One row per input row; other columns are ignored. Size is the number of words; null and empty
    texts have none and are taken 0 times. Rows that share doc_id and source are taken equally often.
    A null source is a source of its own. An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mixing-sizes")
    targets = stored(source_targets(sizes, weights, share, most).coalesce(1), "mixing-targets")
    largest = targets.agg(F.max("documents")).first()[0] or 1
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        sizes["doc_id"], sizes["source"], "size", "source_size", "target",
        F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("part"),
    )
    fractional = (
        planned.where("size > 0 and part > 0")
        .groupBy("source", F.col("doc_id").cast("long").alias("id"), "part")
        .agg(F.sum("size").alias("size"))
    )
    extra = round_parts(fractional, largest).withColumnRenamed("source", "of")
    return planned.join(
        extra, planned["doc_id"].eqNullSafe(extra["id"]) & planned["source"].eqNullSafe(extra["of"]), "left"
    ).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(F.lit(0)).alias("copies"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as :func:`mix_sources` takes it."""
    copies = (
        mix_sources(docs, **settings).where("copies > 0")
        .groupBy(F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"))
        .agg(F.max("copies").alias("times"))
    )
    matched = docs.join(
        copies, docs["doc_id"].eqNullSafe(copies["of_id"]) & docs["source"].eqNullSafe(copies["of_source"])
    )
    worded = matched.where(count_words(docs["text"]) > 0)
    number = "copy"
    while number in docs.columns:
        number += "_"
    repeated = F.explode(F.sequence(F.lit(1), copies["times"])).alias(number)
    return worded.select(*[docs[c] for c in docs.columns], repeated).drop(number)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken from every document when its source is mixed to its target."""
    mixed = mix_sources(read_corpus(spark, tables))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
