"""Tables that the corpus jobs read, and the intermediate tables that they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.session import run_folder


def read_corpus(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing the rows again, also after an executor is lost,
    and Spark knows the table's size when it plans the next join.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
