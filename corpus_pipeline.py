"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, and the folder of
tables for what else it needs (labels, benchmark items).  All but the last
return the columns they were given.  Between stages the documents are written
as Parquet, so a stage can be repeated on its own.

Every stage treats NULL texts as empty, passes extra columns through, and
returns an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.batches import read_table
from tabstat.llm.byte_bpe import Vocabulary, encode_documents
from tabstat.llm.decontaminate import benchmark_passages
from tabstat.llm.exact_dedup import exact_duplicates
from tabstat.llm.quality import LIMIT, fit_quality, held_out
from tabstat.llm.simhash import near_duplicates
from tabstat.sources.snapshots import work_location

ROW = "row number"


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its limit."""
    model = fit_quality(docs, read_table(spark, tables, "labels").where(~held_out()))
    return model.score(docs, score_col="quality score").where(F.col("quality score") >= LIMIT).select(docs.columns)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row.

    Ids can be missing, or repeat with other texts, so rows are told apart by
    this number.  It is written with them, to be the same at every read.
    """
    place = work_location(spark, "numbered-rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(place)
    return spark.read.parquet(place)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of the rows with equal text keep one, with the largest id; a missing id comes last."""
    rows = number_rows(spark, docs)
    key = F.struct(F.col("doc_id").alias("id"), F.col(ROW).alias("row"))
    copies = exact_duplicates(rows.select(key.alias("key"), "text"), "key").where("not kept").select(F.col("key.row").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates keep one row, with the smallest id; a missing id comes last."""
    rows = number_rows(spark, docs)
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(ROW).alias("row"))
    found = near_duplicates(rows.select(key.alias("key"), "text"), shingle=3, radius=3, id_col="key")
    copies = found.where("key <> component_id").select(F.col("key.row").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = number_rows(spark, docs)
    found = benchmark_passages(rows, read_table(spark, tables, "benchmark"), id_col=ROW).select(ROW).distinct()
    return rows.join(found, ROW, "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    encoded = encode_documents(docs.select("doc_id", "text"), Vocabulary(), starts_col=None, decoded_col="text")
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.col("text").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage's result is
    written to the session's checkpoint folder and read again by the next."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        place = work_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
