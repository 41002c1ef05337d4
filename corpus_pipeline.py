"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before has left and returns them in the same columns; the
last returns the packed sequences. ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_dedup import remove_repeated_lines
from tessera.llm.packing import pack_texts
from tessera.llm.quality import keep_good
from tessera.llm.secret_scan import without_secrets
from tessera.llm.simhash import keep_one_per_group
from tessera.llm.storage import written
from tessera.llm.tokenization import vocabulary_path
from tessera.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of three or more lines that an earlier document has; documents stay."""
    return _recounted(remove_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints over three-word shingles lie within three bits."""
    return keep_one_per_group(docs, shingle=3, max_bits=3)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; documents stay."""
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    return _recounted(docs.withColumn("text", without_secrets(F.col("text"), path)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts into sequences: one row per piece."""
    return pack_texts(docs)


STAGES = [("quality", quality), ("line_dedup", line_dedup), ("near_dedup", near_dedup), ("secrets", secrets),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
