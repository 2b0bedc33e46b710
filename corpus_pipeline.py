"""Corpus pipeline from raw documents to token files: filter by language, deduplicate, decontaminate, mix, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import jobs
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.frames import materialize
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.minhash import MinHash
from riskloom.llm.mixing import mix_documents
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.sources.inputs import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents that match none of those languages.

    Documents with null text or no letters are always dropped. A null ``lang`` only excludes a row from training;
    if no row is labeled, the result is empty.
    """
    return LanguageIdentifier.fit(docs).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero, one or two times. Documents with no words are dropped."""
    return mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.BUDGET_SHARE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return its location in the output files and its checksum."""
    return jobs.export_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    The result is empty if the input table is empty or any stage filters out every row.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
