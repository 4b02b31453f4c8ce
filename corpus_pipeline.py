"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: poor documents go, one document of each near-duplicate
group stays, personal data is masked, sources are mixed to their target weights, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.mixing import mixed_documents
from vitalwatch.llm.near_duplicates import without_near_duplicates
from vitalwatch.llm.packing import pack_documents
from vitalwatch.llm.personal_data import fit_field, mask_documents
from vitalwatch.llm.quality import good_documents
from vitalwatch.llm.tokens import vocabulary
from vitalwatch.llm.workspace import read_corpus, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that does."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with personal data replaced by its kind, and ``n_chars`` to match."""
    masked = mask_documents(docs, fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_corpus(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
