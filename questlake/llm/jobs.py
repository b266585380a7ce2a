"""Runnable jobs over the tables ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``.

Every job is ``job(spark, tables_dir) -> DataFrame``.  Jobs that write files do so in a fresh
folder under ``spark.checkpoint.dir``.  Tokenizers are read from the folder that the
environment variable ``TOKENIZER_DIR`` names where the job is started.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlake.llm import (byte_pairs, decontamination, hashed_search, language_models, near_duplicates,
                           repeated_passages, sharding, token_files, toxicity, vector_search, web_archive)
from questlake.session import run_folder
from questlake.sources.parquet import read_table

#: Appended to every document in token files.
END_ID = 2

SHARDS = 40

#: The order of the toxicity chain: whether a text is sound at all, then whether it is toxic.
TOXICITY_CHAIN = ["quality", "toxic"]

#: A text is toxic from this probability on.
TOXIC = 0.5

#: Capture time in archives of pages that come without one.
NO_DATE = "1970-01-01T00:00:00Z"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report what they hold: offset, length and checksum."""
    path = run_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.search(vectors.where("vec_id % 50 = 0"), vectors)


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors most similar to every twentieth one, found through hashes."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return hashed_search.search(vectors.where("vec_id % 20 = 0"), vectors)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return decontamination.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of ids and texts."""
    return byte_pairs.encode_digests(read_table(spark, tables_dir, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out of learning."""
    return language_models.held_out_predictions(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to shards of near equal bytes; the slot map is stored and read back."""
    rows = sharding.slotted(read_table(spark, tables_dir, "documents"))
    size, count = sharding.slot_sizes(rows)
    path = run_folder(spark, "slots")
    sharding.SlotMap.build(size, SHARDS).save(spark, path)
    return sharding.place(rows, sharding.SlotMap.load(spark, path), count).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that stand earlier."""
    return repeated_passages.passage_digests(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels"), TOXICITY_CHAIN)
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), chain)
            .select("row.doc_id", F.element_at("scores", -1).alias("toxicity"))
            .withColumn("toxic", F.col("toxicity") >= TOXIC))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report the records read back."""
    path = run_folder(spark, "archives")
    web_archive.write_archives(read_table(spark, tables_dir, "pages"), path, NO_DATE)
    return web_archive.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
