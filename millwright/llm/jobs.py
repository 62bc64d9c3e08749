"""The corpus operators as jobs over a folder of Parquet tables.

Every job takes (spark, source_dir) and covers all rows of the tables it reads. Tokenizer files come from `tokenizer_dir`,
by default the folder named by the environment variable TOKENIZER_DIR; it has to exist on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm import decontamination, language_id, line_dedup, near_dedup, packing, periodic_runs, quality, simhash, substring_dedup


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier line of the corpus repeats, exactly or but for one word."""
    return line_dedup.dedup_lines(table(spark, source_dir, "documents")).select("doc_id", "lines_removed", "text")


def document_languages(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum of the id, is held out from learning."""
    docs = table(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    languages, chances = language_id.learn(docs.where(~held_out), model)
    found = language_id.identify(docs, languages, chances, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts and the quality verdict of every document, with documents labelled as good for trusted text."""
    trusted = table(spark, source_dir, "labels").where("quality = 1")
    return quality.score_quality(table(spark, source_dir, "documents"), trusted).drop("mark")


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest doc_id."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items found in each document, with their edit distances."""
    found = decontamination.find_leaks(table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids", "distances")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 or more words that an earlier document has, as a digest."""
    cut = substring_dedup.remove_repeats(table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def fingerprint_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of similar documents it belongs to."""
    return simhash.components(table(spark, source_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length in periods; ties go to the smallest start, then period.
    """
    found = periodic_runs.collapse_runs(docs)
    # Quotients of numbers below 2**26 are equal only if they are so exactly.
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"),
                                                             (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
