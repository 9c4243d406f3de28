"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input schema, including extra columns with any name.
Every stage accepts an empty DataFrame, and input texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import remove_contaminated
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.personal_data import redact_documents
from quayside.llm.quality_rules import (
    filter_documents_by_quality,
    build_language_references,
)
from quayside.llm.queries import packing_manifest
from quayside.llm.tables import read_corpus_table
from quayside.workspace import materialize, scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of their language; null and empty texts count as short.

    Documents without a language form their own reference group. Duplicate rows are kept or dropped together.
    """
    return filter_documents_by_quality(docs, build_language_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep one row per cluster, with the smallest id.

    Documents with no words or a null id are never matched and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows with null or empty text are kept.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows are kept, and null text stays null."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks into 2048-token sequences. Null or empty text yields a single EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each intermediate result once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        for stage_index, (name, stage) in enumerate(STAGES[:-1]):
            docs, previous_docs = scratch.store(stage(spark, docs, sf_dir), name), docs
            if stage_index:
                scratch.release(previous_docs)
        name, stage = STAGES[-1]
        return materialize(stage(spark, docs, sf_dir), name)
