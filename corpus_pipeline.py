"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and works on all that the stage before it kept. All but the last return the
columns of docs. `run` writes each stage's result as Parquet to the session's shared folder and reads it for the next, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import decontamination, jobs, line_dedup, near_dedup, packing, quality
from millwright.llm.text import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "n_chars")


def keeps_columns(stage: Stage) -> Stage:
    """A stage that sees columns it does not know under plain names, and returns them as they were."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        plain = [name if name in READ else f"c{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), source_dir).select(*plain).toDF(*docs.columns)

    return run_stage


@keeps_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules. A row without a doc_id is judged like any other."""
    trusted = jobs.table(spark, source_dir, "labels").where("quality = 1")
    kept = quality.score_quality(docs, trusted).where("kept").select(F.col("doc_id").alias("kept_id"), "mark")
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["mark"])
    return docs.join(kept, same, "left_semi")


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without repeated lines. One that loses every line goes; n_chars follows the new text."""
    cut = line_dedup.dedup_lines(docs)
    left = cut.where("lines_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return left


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest doc_id, null before all others.

    Rows are told apart by doc_id and text, so that rows which share an id are judged each by their own text. Of equal rows
    one stays.
    """
    marked = docs.withColumn("mark", F.xxhash64("doc_id", "text"))
    rows = marked.groupBy("mark").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    classes = near_dedup.near_duplicates(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")).where("class_id is not null")
    members = rows.join(classes, F.col("mark") == F.col("doc_id")).select("class_id", "id", "mark")
    first = members.groupBy("class_id").agg(F.min(F.struct("id", "mark"))["mark"].alias("stays"))
    others = stored(members.join(first, "class_id").where("mark != stays").select("mark"))
    left = marked.join(others, "mark", "left_anti")
    again = stored(rows.where("n > 1").select("mark"))
    if again.isEmpty():
        return left
    return left.join(again, "mark", "left_anti").unionByName(left.join(again, "mark", "left_semi").dropDuplicates(["mark"]))


@keeps_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    leaks = decontamination.find_leaks(docs, jobs.table(spark, source_dir, "benchmark"))
    return leaks.where(F.size("item_ids") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place of every document piece in training sequences. The stages share their workers, so little is kept in memory."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), cached_words=150_000)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = jobs.table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
