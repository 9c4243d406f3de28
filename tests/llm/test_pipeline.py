"""Tests for the corpus pipeline. The low-quality documents, duplicates and PII are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.workspace import materialize
from tests.llm.corpus import make_documents_df, generate_prose, with_conflicting_columns
from tests.support import to_records

BENCHMARK_ITEM = generate_prose(900, 30)
CLEAN_DOCS = {n: generate_prose(n, 200) for n in range(30)} | {
    30: generate_prose(30, 30_000)
}
LOW_QUALITY_DOCS = {
    40: None,
    41: "",
    42: generate_prose(42, 10),
    43: generate_prose(43).upper(),
    44: "again and " * 200,
}
DUPLICATE_DOCS = {50: CLEAN_DOCS[3], 51: f"{CLEAN_DOCS[4]} And a few more words."}
CONTAMINATED_DOCS = {
    60: f"{generate_prose(60)} {BENCHMARK_ITEM.lower()} {generate_prose(61)}"
}
PII_DOCS = {70: f"{generate_prose(70)} Write to sam@mail.example.org today."}
INPUT_ROWS = [
    *(
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    ).items(),
    (5, CLEAN_DOCS[5]),
]
EXPECTED_DOCS = CLEAN_DOCS | {70: f"{generate_prose(70)} Write to [EMAIL] today."}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    make_documents_df(spark, INPUT_ROWS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows_and_preserves_columns(
    spark, folder, tokenizer_dir
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*INPUT_ROWS, (None, generate_prose(80))], lang=None)
    )
    columns = docs_df.columns
    expected_ids = [doc_id for doc_id, _ in INPUT_ROWS] + [None]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES,
        (LOW_QUALITY_DOCS, [*DUPLICATE_DOCS, 5], CONTAMINATED_DOCS, []),
    ):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.columns == columns
        assert sorted(
            (row["doc_id"] for row in to_records(docs_df)), key=str
        ) == sorted(expected_ids, key=str)
    assert {
        row["doc_id"]: row["text"] for row in to_records(docs_df)
    } == EXPECTED_DOCS | {None: generate_prose(80)}
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs_df, folder).collect()
    } == set(expected_ids)


def test_end_to_end_run_packs_filtered_and_redacted_documents(
    spark, folder, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    token_ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in EXPECTED_DOCS.items()
    }
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert sum(row.length for row in packed_rows) == sum(map(len, token_ids.values()))
    for row in packed_rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, folder, tokenizer_dir, name, stage):
    assert (
        stage(spark, materialize(make_documents_df(spark, []), name), folder).collect()
        == []
    )
