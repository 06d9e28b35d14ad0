"""From raw documents to token ids, in five stages.

Every stage gets what the one before it kept, written as Parquet and read
again, so a lost executor never sends the work back by more than a stage.

    corpus_pipeline.run(spark, "/data/corpus")

``folder`` holds documents, labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm import bpe, decontaminate, linededup, quality, simhash
from voltsurvey.llm.staging import read, saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.good_documents(docs, read(spark, folder, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one line of each group of nearly equal ones."""
    return linededup.without_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontaminate.without_contaminated(docs, read(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source, ids, and decoded: what the ids stand for."""
    coded = bpe.encode_and_decode(F.col("text"), bpe.tokenizer_json())
    return docs.select("doc_id", "lang", "source", coded.alias("coded")).select("doc_id", "lang", "source", "coded.*")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, on the documents table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
