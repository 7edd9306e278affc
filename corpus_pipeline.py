"""Preparation of a text corpus for language-model training: filter, deduplicate and pack the documents.

Run the stages over a folder that holds ``documents.parquet`` and
``labels.parquet`` with ``run(spark, folder)``.  Each stage's result is
written to the session's shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm import near_duplicates, packing, quality_classifier, toxicity
from subscriber_lake.llm.text_batches import documents, tokenizer_file
from subscriber_lake.session import new_run_dir

CUTOFF = 0.7


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the cutoff."""
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, _labels(spark, folder)), score_col="__score")
    return scored.where(F.col("__score") < CUTOFF).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the cutoff."""
    model = quality_classifier.learn_quality(docs, _labels(spark, folder))
    return quality_classifier.score_quality(docs, model, score_col="__score").where(
        F.col("__score") >= CUTOFF).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: 4-word shingles, at most four differing bits."""
    return near_duplicates.keep_one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of 2048-token sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs, base = documents(spark, folder), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{base}/{number}")
        docs = spark.read.parquet(path)
    return docs
