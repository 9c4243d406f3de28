"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bottom_k import SimilarityConfig
from quayside.llm.decontamination import find_contamination
from quayside.llm.hilbert import shard_by_curve
from quayside.llm.near_duplicates import group_near_duplicates
from quayside.llm.packing import pack_pieces
from quayside.llm.perplexity import score_documents
from quayside.llm.personal_data import personal_data_spans
from quayside.llm.pitman_yor import fit_bigram_model
from quayside.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    quality_score,
)
from quayside.llm.quality_rules import (
    evaluate_document_quality,
    build_language_references,
)
from quayside.llm.tables import read_corpus_table
from quayside.llm.tokenizing import tokenize_documents
from quayside.workspace import materialize

QUALITY_THRESHOLD = 0.3
N_SHARDS = 8
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# PII types that are detected by format alone and counted separately.
CORE_KINDS = ("email", "ip", "card", "phone")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one of five folds from model training."""
    held_out = _assign_fold(5).eqNullSafe(0)
    doc_features = extract_document_features(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = fit_quality_model(
        doc_features, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = doc_features.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score(model, "features").alias("score"),
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot to enable data skipping by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("bigint").alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    catalog = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, "lang", "source"
    )
    sharded = shard_by_curve(
        materialize(catalog, "catalog"),
        ["lang", "source", "size"],
        N_SHARDS,
        key=["doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, by_word=True
    )
    with_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(materialize(with_checksums, "token-pieces"), SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as the fitted packing patterns allow."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = F.array_sort(F.array_distinct("matches.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the corpus-wide character and word distributions of its language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_document_quality(docs, build_language_references(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their shingles, and mark the first of each group as ``kept``."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for the types in ``CORE_KINDS``."""
    detections = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", personal_data_spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model, holding out one of seven folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(7).eqNullSafe(2)
    model = fit_bigram_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
