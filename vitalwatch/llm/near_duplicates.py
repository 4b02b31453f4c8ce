"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A shingle weighs 1, and 1 more each time its count in the text doubles. Each unit of weight is an element
that sends arrivals into the slots of a signature, as a Poisson process; a slot keeps the element that came
first. Two texts agree in a slot with their probability Jaccard similarity. A text stops once no later
arrival can come first anywhere. Texts that agree in a whole band of slots are candidates, and count as
linked if the exact similarity of the same elements is high enough.

Texts with the same elements form one class, and only one of a class is compared. In a small group of
texts that agree in a band, each is compared with each. In a large one all are compared with one leader
first. Those that this doesn't connect with it, such as texts that merely share a common passage, are then
compared with the whole group, block by block. So every pair of candidates is compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.components import connected, spanning_links
from vitalwatch.llm.hashing import mix, shingle_hashes
from vitalwatch.llm.workspace import read_corpus, stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8

#: A pair at the least similarity shares a band with probability 1 - (1 - 0.8 ** 5) ** 20 = 0.9996.
BANDS = 20
BAND_SLOTS = 5

#: Up to this many texts that agree in a band are compared each with each.
SMALL_GROUP = 16

#: Most texts and shingles in a block of a large group, on average.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 250_000

#: Size of the bitmaps that tell which texts to read again, and which keys occur twice: 32 MB.
MOST_BITS = 1 << 28

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BATCH_CHARS = 3_000_000  # text hashed at a time
_COLUMNS = 4096  # shingles in one matrix product


def prob_min_hash(elements: np.ndarray, owner: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Signatures (texts by slots) of elements of equal weight; a text without any keeps zeros.

    ``owner`` is each element's text.
    """
    first = np.full(texts * slots, np.inf)
    signature = np.zeros(texts * slots, np.uint64)
    time, draw = np.zeros(len(elements)), elements.copy()
    active = np.arange(len(elements))
    while len(active):
        draw[active] += _STEP
        random = mix(draw[active])
        time[active] -= np.log(((random >> np.uint64(20)).astype(float) + 1) / (1 << 44))
        slot = owner[active] * slots + (mix(random) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time[active])
        won = time[active] == first[slot]
        signature[slot[won]] = elements[active[won]]
        # Later arrivals of an element matter only while some slot is open to them.
        active = active[time[active] < first.reshape(texts, slots).max(axis=1)[owner[active]]]
    return signature.reshape(texts, slots)


def weighted_shingles(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all texts, one for each unit of a shingle's weight, and the text of each."""
    shingles, owner = shingle_hashes(texts, width)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    weight = np.frexp(np.diff([*at, len(shingles)]))[1]
    unit = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    return mix(np.repeat(shingles[at], weight) + unit.astype(np.uint64) * _STEP), np.repeat(owner[at], weight)


def _fingerprints(elements: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """One number for the elements of each text, whatever their order."""
    found = np.zeros(texts, np.uint64)
    np.add.at(found, owner, mix(elements))
    return found.view(np.int64)


def _batches(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of a frame with a bounded amount of text, or a single long text."""
    part = frame["text"].str.len().fillna(0).cumsum() // _BATCH_CHARS
    for _, some in frame.groupby(part, sort=True):
        yield some


def signatures(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, shingle_set, n_elements, bands): a fingerprint and the number of a text's elements, and a key of
    each band's slots. Texts without words have a null fingerprint.
    """
    def sign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in _batches(frame):
                n = len(some)
                elements, owner = weighted_shingles(list(some["text"]), width)
                slots = prob_min_hash(elements, owner, n, BANDS * BAND_SLOTS)
                factors = mix(np.arange(1, BAND_SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
                bands = mix((mix(slots).reshape(n, BANDS, BAND_SLOTS) * factors).sum(axis=2, dtype=np.uint64)).view(np.int64)
                sizes = np.bincount(owner, minlength=n)
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy(),
                    "shingle_set": pd.Series(_fingerprints(elements, owner, n), dtype="Int64").where(sizes > 0),
                    "n_elements": sizes,
                    "bands": [b if size else None for b, size in zip(bands, sizes)],
                })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        sign, "doc_id long, shingle_set long, n_elements long, bands array<long>"
    )


def shingle_sets(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, shingles): the elements of each text (doc_id, text) whose fingerprint is ``shingle_set``.

    They are cut to 32 bits. Chance matches so raise the similarity with a text of n words by n / 2 ** 32 at most.
    """
    def collect(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for some in _batches(frame):
                elements, owner = weighted_shingles(list(some["text"]), width)
                edges = np.searchsorted(owner, np.arange(len(some) + 1))
                right = _fingerprints(elements, owner, len(some)) == some["shingle_set"].to_numpy()
                short = elements.astype(np.uint32).view(np.int32)
                sets = [short[edges[i]:edges[i + 1]] for i in np.flatnonzero(right)]
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy()[right], "shingles": sets})

    return docs.mapInPandas(collect, "doc_id long, shingles array<int>")


def _likely_among(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` whose value of ``column`` is in ``wanted``, and a few others: what remains is short enough to shuffle.

    One bit stands for each value's hash, in bitmaps of at most MOST_BITS altogether, which every task gets.
    """
    least = 16 * wanted.count()
    bits = next((1 << n for n in range(15, MOST_BITS.bit_length()) if 1 << n >= least), MOST_BITS)
    hashed = 1 + F.pmod(F.xxhash64(column), F.lit(bits))
    at = F.bitmap_bit_position(hashed)
    maps = wanted.groupBy(F.bitmap_bucket_number(hashed).alias("bucket")).agg(F.bitmap_construct_agg(at).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), F.bitmap_bucket_number(hashed) == F.col("bucket")).where(
        F.getbit(byte, (at % 8).cast("int")) == 1
    ).select(*rows.columns)


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``pairs`` (a, b) whose shingle sets have at least the Jaccard similarity ``least``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        # Many pairs may have one b: they are joined while short, and then dealt out by a.
        pairs.join(right, "b").join(left, "a")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
        .where(F.col("common") >= least * (F.col("sizes") - F.col("common")))
        .select("a", "b")
    )


def _with_leaders(members: DataFrame) -> DataFrame:
    """``members`` (key, id, size) of groups of two and more, with the group's ``n``, ``leader`` and ``leader_size``."""
    # Most keys stand alone. The others are written first, so that only their members need to be shuffled.
    groups = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shingle-groups")
    grouped = stored(_likely_among(members, groups, "key").join(groups, "key"), "shingle-group-members")
    # The same order everywhere, so that texts meet the same leader in most of the bands they share.
    first = F.min(F.struct(F.xxhash64("id"), F.col("id").alias("leader"), F.col("size").alias("leader_size")))
    return grouped.join(grouped.groupBy("key").agg(first.alias("first")).select("key", "first.leader", "first.leader_size"), "key")


def common_shingles(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``some`` has in common with each of ``others``."""
    both = np.intersect1d(np.concatenate(some), np.concatenate(others))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Column and row of each shingle that both sides have, by column."""
        shingles, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        column = np.searchsorted(both, shingles)
        shared = np.flatnonzero(np.append(both, 0)[column] == shingles)
        shared = shared[column[shared] < len(both)]
        shared = shared[np.argsort(column[shared], kind="stable")]
        return column[shared], row[shared]

    def part(column: np.ndarray, row: np.ndarray, begin: int, sets: int) -> np.ndarray:
        a, b = np.searchsorted(column, [begin, begin + _COLUMNS])
        has = np.zeros((sets, min(_COLUMNS, len(both) - begin)), np.float32)
        has[row[a:b], column[a:b] - begin] = 1
        return has

    common, left, right = np.zeros((len(some), len(others))), places(some), places(others)
    for begin in range(0, len(both), _COLUMNS):
        common += part(*left, begin, len(some)) @ part(*right, begin, len(others)).T
    return common


def _links_in_large_groups(large: DataFrame, found: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that, with those ``found``, connect all similar texts of each group in ``large`` (key, leader, id, size)."""
    known = stored(connected(found), "shingle-known")
    of_leader = known.select(F.col("id").alias("leader"), F.col("component").alias("led"))
    # Sizes and numbers of texts come from short rows; the shingles join last, and once.
    members = large.join(known, "id", "left").join(of_leader, "leader", "left").select(
        "key", "id", "size", F.coalesce("component", "id").alias("component"),
        (F.coalesce("component", "id") == F.coalesce("led", "leader")).alias("joined"),
    )
    # Blocks of texts not joined with the leader come first; a group without any is settled.
    count = lambda which: F.ceil(F.greatest(
        F.sum(F.when(which, F.lit(1))) / BLOCK_TEXTS, F.sum(F.when(which, F.col("size"))) / BLOCK_SHINGLES
    ))
    counts = members.groupBy("key").agg(count(~F.col("joined")).alias("apart"), count(F.col("joined")).alias("together")).where("apart > 0")
    number = F.when(F.col("joined"), F.col("apart") + F.pmod(F.xxhash64("id"), "together")).otherwise(F.pmod(F.xxhash64("id"), "apart"))
    numbered = stored(members.join(counts, "key").withColumn("number", number), "shingle-block-numbers")
    blocks = stored(
        numbered.join(sets.withColumnRenamed("doc_id", "id"), "id")
        .groupBy("key", "apart", "number").agg(F.collect_list(F.struct("id", "component", "shingles")).alias("texts")),
        "shingle-blocks",
    )
    some = blocks.where("number < apart").select("key", F.col("number").alias("with"), F.col("texts").alias("some"))
    others = blocks.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.least("number", F.col("apart") - 1))).alias("with"), F.col("texts").alias("others"))

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for left, right in zip(frame["some"], frame["others"]):
                one, other = [x["shingles"] for x in left], [x["shingles"] for x in right]
                common = common_shingles(one, other)
                sizes = np.array([len(x) for x in one])[:, None] + np.array([len(x) for x in other])
                apart = np.array([x["component"] for x in left])[:, None] != np.array([x["component"] for x in right])
                links = spanning_links((common >= least * (sizes - common)) & apart)
                yield pd.DataFrame({"a": [left[i]["id"] for i, _ in links], "b": [right[j]["id"] for _, j in links]}, dtype="int64")

    return stored(some.join(others, ["key", "with"]).select("some", "others").mapInPandas(compare, "a long, b long"), "shingle-block-links")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Group of each document: (doc_id, class_id, component_id, kept), one row per doc_id.

    ``class_id`` is the smallest doc_id with the same weighted shingles, ``component_id`` the smallest
    one reachable over links, and ``kept`` tells whether that is the document itself. A text of fewer
    than ``width`` words is one shingle. Texts that are null or have no word link with nothing. Rows
    without a doc_id are left out. Rows that repeat one count as one document, which belongs to the last class
    of its texts.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = stored(signatures(known, width), "shingle-signatures")
    classes = signed.where("shingle_set is not null").groupBy("shingle_set").agg(
        F.min("doc_id").alias("class_id"), F.first("n_elements").alias("size"), F.first("bands").alias("bands")
    )
    classes = stored(classes, "shingle-classes")
    keyed = classes.select(F.col("class_id").alias("id"), "size", "shingle_set", F.posexplode("bands").alias("band", "slots")).select(
        F.xxhash64("band", "slots").alias("key"), "id", "size", "shingle_set"
    )
    shared = stored(_with_leaders(keyed), "shingle-bands")
    # Texts of very different sizes can't be similar enough.
    alike = lambda one, other: F.least(one, other) >= least * F.greatest(one, other)
    led = shared.where("id <> leader")
    small = led.where(F.col("n") <= SMALL_GROUP).groupBy("key", "leader").agg(F.collect_set(F.struct("id", "size")).alias("texts"))
    each = small.select("texts", F.explode("texts").alias("a")).select("a", F.explode("texts").alias("b")).where("a.id > b.id")
    each = each.where(alike(F.col("a.size"), F.col("b.size"))).select("a.id", "b.id")
    pairs = led.where(alike(F.col("size"), F.col("leader_size"))).select(F.col("id").alias("a"), F.col("leader").alias("b")).union(each).distinct()
    asked = stored(shared.select(F.col("id").alias("doc_id"), "shingle_set").distinct(), "shingle-asked")
    wanted = _likely_among(known, asked, "doc_id").join(asked, "doc_id").select("doc_id", "text", "shingle_set")
    sets = stored(shingle_sets(wanted, width), "shingle-sets")
    found = stored(_similar(stored(pairs, "shingle-pairs"), sets, least), "shingle-links")
    large = shared.where(F.col("n") > SMALL_GROUP).select("key", "leader", "id", "size")
    groups = connected(found.union(_links_in_large_groups(large, found, sets, least)))
    class_of = signed.join(classes.select("shingle_set", "class_id"), "shingle_set", "left").groupBy("doc_id").agg(
        F.max(F.coalesce("class_id", "doc_id")).alias("class_id")
    )
    component = F.coalesce("component", "class_id")
    return class_of.join(groups, class_of["class_id"] == groups["id"], "left").select(
        "doc_id", "class_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group; rows without a doc_id stay.

    Of rows that repeat a kept doc_id, all stay.
    """
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, tables))
