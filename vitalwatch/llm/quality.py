"""Quality rules per document and per host.

Documents that are too short or mostly repeat themselves fail. Failures are counted per host; a
host's failure rate is shrunk toward the rate of all hosts by a beta prior fitted to them, so a few
bad pages don't condemn a small host. All documents of a host whose shrunk rate is too high go.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.workspace import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: A host goes when more than this share of its documents is expected to fail.
MOST_FAILURES = 0.8


def _same_window(one: Column, other: Column, low: Column) -> Column:
    """Whether two packed windows agree above their position bits and hold the same words."""
    same_hash = F.bitwise_not(low).bitwiseAND(one.bitwiseXOR(other)) == 0
    words = lambda x: F.slice("words", x.bitwiseAND(low).cast("int") + 1, 3)
    return F.when(same_hash, words(one) == words(other)).otherwise(False)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Rule measures of each document: (doc_id, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed), one row per input row.

    Words are runs of characters other than ASCII white space; a null text has none.
    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    words in 3-word windows that occur at least twice.

    To find those, each window becomes one long: high bits of its hash, then its position. Sorting
    brings equal windows together; the positions of those with an equal neighbour, sorted again,
    give the words covered. Windows with equal hashes count as equal only if their words are.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    basic = docs.select(
        "doc_id", "source",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    counted = basic.select(
        "doc_id", "source", "words", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # All bits that a position in this text can need.
        (F.pow(F.lit(2.0), F.ceil(F.log2(F.size("words") + 1.0))) - 1).cast("long").alias("low"),
    )
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)])  # the hash of words i to i+2
    places = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    packed = counted.withColumn(
        "windows",
        F.sort_array(F.transform(places, lambda i: F.bitwise_not("low").bitwiseAND(window(i)).bitwiseOR(i.cast("long")))),
    )
    twice = F.filter(
        "windows",
        lambda x, i: _same_window(x, F.get("windows", i - 1), F.col("low")) | _same_window(x, F.get("windows", i + 1), F.col("low")),
    )
    placed = packed.withColumn("places", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("low")))))
    covered = F.transform("places", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("places", i + 1) - p, F.lit(3).cast("long"))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    measured = placed.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """Each host's failures: (source, documents, failures, failure_rate, host_failed).

    The beta prior has the mean and variance of the hosts' own rates (method of moments), less the
    variance that chance alone gives; with one host, or none that differ, it weighs 1,000 documents.
    Documents without a source belong to no host.
    """
    hosts = measured.where("source is not null").groupBy("source").agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(
        F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")
    ).select(
        "mean",
        # For a beta distribution, variance = mean * (1 - mean) / (weight + 1).
        F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.coalesce(
            F.try_divide(F.col("mean") * (1 - F.col("mean")), F.greatest(F.lit(0.0), F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("chance"))) - 1,
            F.lit(1000.0),
        ))).alias("weight"),
    )
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select(
        "source", "documents", "failures", shrunk.alias("failure_rate"), (shrunk > most_failures).alias("host_failed")
    )


def judge_documents(docs: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """Measures of each document with ``kept``: whether it passes the rules and its host does.

    One row per input row; columns other than doc_id, text and source are ignored. An empty table
    gives an empty result.
    """
    measured = stored(measure_documents(docs), "quality-measures")
    hosts = host_verdicts(measured, most_failures).select(F.col("source").alias("host"), "failure_rate", "host_failed")
    return measured.join(hosts, measured["source"] == hosts["host"], "left").select(
        *measured.columns, "failure_rate",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
    )


def good_documents(docs: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged, also where a doc_id is null or repeats."""
    # Rows with the same text and source have the same verdict.
    row = F.struct("doc_id", F.xxhash64("text", "source").alias("content"))
    judged = judge_documents(docs.select(row.alias("doc_id"), "text", "source"), most_failures)
    failed = judged.where("not kept").select(F.col("doc_id").alias("failed_row")).distinct()
    return docs.join(failed, row == F.col("failed_row"), "left_anti")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return judge_documents(read_corpus(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate"
    )
