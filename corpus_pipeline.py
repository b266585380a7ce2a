"""From raw documents to token ids: what is toxic, doubled, repeated or from benchmarks goes.

``STAGES`` are run in order.  Each takes (spark, docs, tables_dir) and works on what the stage
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlake.llm import byte_pairs, decontamination, jobs, near_duplicates, repeated_passages, toxicity
from questlake.session import run_folder
from questlake.sources.parquet import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain, learned from the labelled ones, doesn't reject."""
    chain = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"), jobs.TOXICITY_CHAIN)
    scored = toxicity.score_toxicity(docs, chain)
    return scored.where(F.element_at("scores", -1) < jobs.TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that stand in earlier ones; ``n_chars`` follows the text."""
    return repeated_passages.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't hold a noticeable share of benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return byte_pairs.encode_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
