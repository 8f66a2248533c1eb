"""From raw documents to packed training sequences, in stages.

Every stage reads what the one before it kept, from Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from printstock.llm.near_duplicates import near_duplicates
from printstock.llm.packing import pack_texts
from printstock.llm.quality_model import score_quality
from printstock.llm.quality_rules import apply_rules
from printstock.llm.repeated_passages import remove_repeated_passages
from printstock.llm.storage import stored


#: Marks the column with the keys of the rows, whatever its name.
ROW_KEY = {"corpus_pipeline": "key of the row"}


def _free(docs: DataFrame, name: str) -> str:
    """``name``, or the next longer one that no column of ``docs`` has."""
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of its own for every row, in the order of ``doc_id``, and the name of that column.

    Ids can be null or repeated, so they can't tell rows apart.  The first stage
    stores the keys, later ones find them in their input by their mark; given
    columns keep their names and meaning.
    """
    for field in docs.schema.fields:
        if field.metadata == ROW_KEY:
            return docs, field.name
    key = _free(docs, "row_id")
    ordered = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), key)
    keyed = ordered.select(*docs.columns, F.monotonically_increasing_id().alias(key, metadata=ROW_KEY))
    return stored(keyed, "keyed-rows"), key


def _by_row(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the key of the row in place of ``doc_id``."""
    return docs.drop("doc_id").withColumnRenamed(key, "doc_id")


def _only(docs: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows whose keys are in ``kept``, as its ``doc_id``."""
    return docs.join(kept.select(F.col("doc_id").alias(key)).hint("merge"), key, "left_semi").select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, those without an id too."""
    docs, key = _keyed(docs)
    return _only(docs, key, apply_rules(_by_row(docs, key)).where("kept"))


def keep_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, those without an id too."""
    docs, key = _keyed(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").join(docs.select("doc_id", key), "doc_id")
    return _only(docs, key, score_quality(_by_row(docs, key), _by_row(labels, key)).where("predicted = 1"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates, also where copies share an id or have none."""
    docs, key = _keyed(docs)
    return _only(docs, key, near_duplicates(_by_row(docs, key)).where("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that a row before them holds, whatever their ids."""
    docs, key = _keyed(docs)
    given = _free(docs, "given_id")
    by_row = docs.withColumnsRenamed({"doc_id": given, key: "doc_id"})
    return remove_repeated_passages(by_row).withColumnsRenamed({"doc_id": key, given: "doc_id"})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents that are left."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; returns the training sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
