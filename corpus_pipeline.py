"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to shared
storage and read back, so losing an executor recomputes at most one stage's tasks.

Every stage drops rows with a null ``doc_id``, treats null text as empty, never truncates text and
returns empty output for empty input. All stages except packing pass extra columns through. The
deduplication stages keep one copy of duplicate rows or texts; the others process every row alike.
"""

from pyspark.sql import DataFrame, SparkSession

from policylake.llm.corpus import read_table
from policylake.llm.exact_dedup import drop_exact_duplicates
from policylake.llm.mixing import apply_mix
from policylake.llm.near_duplicates import drop_near_duplicates
from policylake.llm.packing import pack_with_checksums
from policylake.llm.toxicity import (
    fit_toxicity,
    read_training_labels,
    drop_toxic_documents,
)
from policylake.sources.folders import work_folder, work_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    return drop_toxic_documents(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2,048-token sequences and return each segment with its ``ids``."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, name)
        with work_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
