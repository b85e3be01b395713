"""Pipeline that converts raw documents into token files in training order.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the previous
stage's full output back from Parquet. All stages except the last return the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cubemill.llm.corpus import stage, stored_order
from cubemill.llm.decontamination import drop_contaminated
from cubemill.llm.jobs import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    tiered_curriculum,
    get_tokenizer_path,
)
from cubemill.llm.mixing import mix_in_training_order
from cubemill.llm.quality import drop_low_quality
from cubemill.llm.simhash import drop_near_duplicates
from cubemill.llm.token_files import read_token_files, write_token_files
from cubemill.session import session_builder
from cubemill.sources.tables import read_table
from cubemill.workspace import new_temp_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the curriculum samples a document, in training order."""
    return mix_in_training_order(docs, tiered_curriculum)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files in training order and return each document's position and checksum."""
    path = output_dir or new_temp_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE)
    write_token_files(docs, path, tokenizer_path, END_OF_DOCUMENT_ID, stored_order())
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages. Without ``output_dir``, the token files are deleted on application exit."""
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, final_stage) = STAGES
    for name, transform in selection_stages:
        docs = stage(transform(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    written = run(
        session_builder().getOrCreate(), arguments.data_dir, arguments.output_dir
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
