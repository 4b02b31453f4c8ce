"""Records of CSV files whose quoted cells may hold line breaks, read by many tasks however large a file is.

A line alone doesn't tell whether it starts a record or goes on inside a quoted cell. But each line tells
how it would end in either case. These small answers are chained, first within each block of a file, then
over its blocks, which settles where every record starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ends_quoted(text: Column) -> Column:
    """Whether text that starts a cell ends inside a quoted cell; a quote within a plain cell is text."""
    single = F.replace(F.concat(F.lit(","), text), F.lit('""'), F.lit(""))
    return (F.regexp_replace(single, r'\G,(?:"[^"]*+"[^,]*+|[^",][^,]*+)?', "") != "").cast("int")


def _chained(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``fixed_before`` and ``flip_before``: what all earlier rows of a group do to the state together.

    A row sets the state to ``fixed`` or, where that is null, turns it over if ``flip`` is 1.
    """
    so_far = Window.partitionBy(*keys).orderBy(order)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("_flips", F.sum("flip").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    fixing = F.when(F.col("fixed").isNotNull(), F.struct("fixed", "_flips"))
    since = counted.withColumn("_since", F.last(fixing, ignorenulls=True).over(earlier))
    flips = F.col("_flips") - F.col("flip") - F.coalesce("_since._flips", F.lit(0))
    return since.withColumns({
        "fixed_before": ((F.col("_since.fixed") + flips) % 2).cast("int"), "flip_before": (flips % 2).cast("int"),
    }).drop("_flips", "_since")


def _state(entry: Column | int) -> Column:
    """The state before a row whose group is entered in the state ``entry``: 1 inside a quoted cell."""
    return F.coalesce("fixed_before", (F.col("flip_before") + entry) % 2)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line, record) for each record of a CSV file or folder, without headers and blank lines.

    ``block`` and ``line`` order the records of a file. Cells keep their line breaks as they are. The
    lines are shuffled once, by block; only records that cross a block's border are joined beyond it.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        F.when(text.contains('"'), _ends_quoted(text)).otherwise(0).alias("plain"),
        F.when(text.contains('"'), _ends_quoted(F.concat(F.lit('"'), text))).otherwise(1).alias("quoted"),
    )
    steps = lines.withColumns({
        "fixed": F.when(F.col("plain") == F.col("quoted"), F.col("plain")),
        "flip": (F.col("plain") > F.col("quoted")).cast("int"),
    })
    placed = _chained(steps, ["file", "block"], "line")

    # How each block ends, and where its last record starts, for either state at its start.
    end = F.max(F.struct(
        "line", F.coalesce("fixed", (F.col("fixed_before") + F.col("flip")) % 2).alias("fixed"),
        F.when(F.col("fixed").isNull() & F.col("fixed_before").isNull(), (F.col("flip_before") + F.col("flip")) % 2)
        .otherwise(0).alias("flip"),
    ))
    heads = [F.max(F.when(_state(entry) == 0, F.col("line"))).alias(f"head_{entry}") for entry in (0, 1)]
    blocks = placed.groupBy("file", "block").agg(end.alias("end"), *heads).select(
        "file", "block", "end.fixed", "end.flip", "head_0", "head_1"
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = _chained(blocks, ["file"], "block").withColumn("entry", _state(0)).select(
        "file", "block", "entry",
        F.last(F.when(F.col("entry") == 0, F.col("head_0")).otherwise(F.col("head_1")), ignorenulls=True).over(earlier).alias("open"),
    )

    in_block = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    own = F.max(F.when(_state(F.col("entry")) == 0, F.col("line"))).over(in_block)
    pieces = (
        placed.join(entered, ["file", "block"]).withColumn("own", own)
        .groupBy("file", "block", "own", "open").agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("lines"))
        .withColumn("piece", F.array_join(F.transform("lines", lambda line: line["value"]), "\n"))
    )
    rest = pieces.where("own is null").groupBy("file", F.col("open").alias("own")).agg(
        F.sort_array(F.collect_list(F.struct("block", "piece"))).alias("rest")
    )
    whole = F.concat("piece", F.coalesce(F.array_join(F.transform("rest", lambda r: F.concat(F.lit("\n"), r["piece"])), ""), F.lit("")))
    records = pieces.where("own is not null").join(rest, ["file", "own"], "left").select(
        "file", "block", F.col("own").alias("line"), F.regexp_replace(whole, r"\r\z", "").alias("record")
    ).where("record <> ''")
    header = records.groupBy("file").agg(F.min(F.struct("block", "line")).alias("header"))
    return records.join(header, "file").where(F.struct("block", "line") != F.col("header")).drop("header")
