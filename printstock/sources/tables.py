"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from printstock.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, ``{tables_dir}/{name}.parquet``, with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy handles on the input tables of one folder."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
