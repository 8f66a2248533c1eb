"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from printstock.session import fresh_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below ``spark.checkpoint.dir`` and read again.

    This cuts the lineage, so a lost executor costs no more than the tasks since
    the last stored table, and later steps read only the columns they need.
    """
    path = fresh_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
