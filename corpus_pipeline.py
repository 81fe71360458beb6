"""Pipeline that cleans raw documents and encodes them as token IDs.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. It
processes the full output of the previous stage, and its result is written as Parquet before the
next one starts. All but the last preserve the `documents` schema. These stages run hundreds of
Spark jobs, so they release the application's unused memory as they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertloom.llm.byte_bpe import RANK_FILE, ByteBpe, encode
from alertloom.llm.corpus import read_table, vocabulary_file
from alertloom.llm.decontamination import build_continuation_items, drop_contaminated
from alertloom.llm.jaccard_join import drop_near_duplicates
from alertloom.llm.line_dedup import drop_repeated_lines
from alertloom.llm.toxicity import drop_toxic
from alertloom.memory import releasing_memory
from alertloom.sources.workspace import JobOutput, scratch


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score exceeds the threshold for their language."""
    with releasing_memory(spark):
        return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty."""
    with releasing_memory(spark):
        return drop_repeated_lines(docs).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    with releasing_memory(spark):
        return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item."""
    with releasing_memory(spark):
        return drop_contaminated(
            docs, build_continuation_items(read_table(spark, sf_dir, "benchmark"))
        )


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents with byte-level BPE, returning `doc_id`, `n_tokens` and `ids`."""
    return encode(docs, ByteBpe.load(vocabulary_file(RANK_FILE)))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, saving each result in `output_dir` under the stage name."""
    output = JobOutput(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        with scratch(spark):
            docs = output.save(stage_name, transform(spark, docs, sf_dir))
    return docs
