"""Tests for bill ingestion, the preparation job, incremental merges and their input and output files."""

import gzip
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from quayside.jobs import merge, prepare
from quayside.operators.vocabulary import build_text_vocabulary
from quayside.plans import features_sql, preparation_sql
from quayside.schema import BILL_COLUMNS, UNKNOWN_TOKEN
from quayside.session import overridden
from quayside.sources import feature_specs, files
from quayside.sources.bills import read_bill_archive
from quayside.sources.csv_tables import read_csv
from quayside.sources.tables import read_table, write_table
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    current,
    make_df,
    load,
    read_json,
    run_duckdb_sql,
)


@pytest.fixture
def archive(tmp_path):
    older = make_arrow_table(
        "bills",
        [{"carrier_code": "A", "arrival_date_delay": NAN}, {"carrier_code": " A"}],
    )
    newer = make_arrow_table("bills", [{"carrier_code": "A"}])
    pq.write_table(older, tmp_path / "2020.parquet")
    pq.write_table(newer.select(newer.column_names[:0:-1]), tmp_path / "2021.parquet")
    return str(tmp_path)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_archive_columns_are_resolved_by_name(spark, archive):
    columns = ["carrier_code", "arrival_date_delay"]
    assert (
        read_bill_archive(spark, archive, columns=columns, drop_repeats=False).count()
        == 3
    )
    deduplicated_df = read_bill_archive(
        spark, archive, ["2021.parquet", "2020.parquet"], columns
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (" A", None, "2020.parquet"),
        ("A", None, "2020.parquet"),
    ]
    assert read_bill_archive(spark, archive, ["2020.parquet"]).columns == [
        *BILL_COLUMNS,
        "source_name",
    ]


def test_errors_identify_invalid_file_column_or_period(spark, archive):
    with pytest.raises(FileNotFoundError, match="2019.parquet"):
        read_bill_archive(spark, archive, ["2019.parquet"])
    with pytest.raises(ValueError, match="2021.parquet lacks the columns.*bill_id"):
        prepare.prepare_period(
            spark, [f"{archive}/2020.parquet", f"{archive}/2021.parquet"], "p", archive
        )
    with pytest.raises(ValueError, match="unknown columns.*colour"):
        read_bill_archive(spark, archive, columns=["colour"])
    with pytest.raises(ValueError, match="period"):
        prepare.prepare_period(spark, [f"{archive}/2020.parquet"], "../p", archive)


def test_unknown_token_keeps_sort_position_only_when_present_in_data(spark):
    shipments_df = make_df(
        spark,
        "shipments",
        [{"carrier_code": "!", "vessel_name": "!"}, {"carrier_code": "A"}],
    )
    tokens = (
        build_text_vocabulary(shipments_df)
        .toPandas()
        .sort_values("token_index")
        .groupby("feature")
        .token
    )
    assert list(tokens.get_group("carrier_code")) == [UNKNOWN_TOKEN, "!", "A"]
    assert list(tokens.get_group("vessel_name")) == ["!", UNKNOWN_TOKEN]


def test_spec_exceeding_variant_size_limit_is_read_in_full(spark, tmp_path):
    tokens = [f"{i:04d}" * 10_000 for i in range(3400)] + ["last"]
    path = tmp_path / "large.json"
    path.write_text(
        json.dumps(
            {
                "x": ["name"],
                "y": [],
                "type_x": {"categorical_str_w_vocab": {"name": tokens}},
            }
        )
    )
    assert path.stat().st_size > 128 * 1024**2
    vocabulary = feature_specs.extract_vocabulary(
        spark.read.text(str(path), wholetext=True).toDF("spec_json")
    )
    assert vocabulary.where("length(token) < 10").collect() == [
        ("name", "last", len(tokens))
    ]


def test_spec_written_by_multiple_tasks_is_one_complete_document(
    spark, awkward_dir, tmp_path
):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        published_spec, path = prepare.publish_spec(
            read_table(spark, awkward_dir, "shipments"), "p", str(tmp_path)
        )
    categorical_df = feature_specs.get_spec_columns(published_spec).where(
        "kind = 'categorical_str_w_vocab'"
    )
    vocabularies = dict(categorical_df.select("column_name", "vocabulary").collect())
    assert read_json(Path(path))["type_x"]["categorical_str_w_vocab"] == vocabularies
    spec = feature_specs.read_spec(spark, path)
    assert (list(spec.features.items()), spec.targets, spec.classes) == (
        list(published_spec.features.items()),
        published_spec.targets,
        published_spec.classes,
    )
    assert_same_rows(
        spec.vocabulary,
        run_duckdb_sql(features_sql.TEXT_VOCABULARIES, awkward_dir).drop_columns(
            "n_rows"
        ),
    )


def test_read_csv_handles_byte_order_mark_and_column_selection(spark, tmp_path):
    path = tmp_path / "table.csv.gz"
    path.write_bytes(
        gzip.compress('id,name,sizes\n1,NA,"[1,2]"\n2,,\n'.encode("utf-8-sig"))
    )
    df = read_csv(
        spark,
        str(path),
        {"id": "int", "name": "string", "sizes": "array<int>"},
        ["sizes", "id"],
    )
    assert list(map(tuple, df.collect())) == [([1, 2], 1), (None, 2)]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "table.csv").write_text("port,vessel\nA,B\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), {"vessel": "string", "port": "string"}).collect()


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    bills_df = read_table(spark, awkward_dir, "bills")
    table_dir = str(tmp_path)
    assert merge.read_merged_table(spark, table_dir).isEmpty()
    for predicate in ("bill_id > 700", "bill_id BETWEEN 500 AND 800", "bill_id < 500"):
        assert merge.merge_delivery(bills_df.where(predicate), table_dir)
    files_before = list_data_files(tmp_path)
    assert merge.merge_delivery(bills_df, table_dir) == []
    assert list_data_files(tmp_path) == files_before
    assert_same_rows(
        merge.read_merged_table(spark, table_dir),
        run_duckdb_sql(preparation_sql.MODEL_TABLE, awkward_dir),
    )


def test_merge_scans_delivery_once(spark, tmp_path):
    n_read = spark.sparkContext.accumulator(0)
    table_dir = str(tmp_path / "store")

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def merge_and_count_reads(bills_df, expected_months: list[int]) -> int:
        n_read.value = 0
        assert (
            merge.merge_delivery(
                bills_df.mapInArrow(count_rows, bills_df.schema), table_dir
            )
            == expected_months
        )
        return n_read.value

    def write_delivery(name: str):
        rows = [
            {"vessel_name": f"{name} {i}", "report_month": 202101 + i % 2}
            for i in range(40)
        ]
        return write_table(
            make_df(spark, "bills", rows).repartition(4), str(tmp_path / name)
        )

    first_df = write_delivery("first")
    second_df = write_delivery("second")
    with overridden(spark, {"spark.sql.files.minPartitionNum": "4"}):
        # The initial load re-reads only its first rows, to check that the delivery is not empty.
        assert 40 <= merge_and_count_reads(first_df, [202101, 202102]) < 60
    assert merge_and_count_reads(second_df, [202101, 202102]) == 40
    assert merge_and_count_reads(second_df, []) == 40


def test_merge_handles_empty_deliveries_duplicates_and_nulls(spark, tmp_path):
    table_dir = str(tmp_path)
    noop_deliveries = (
        [],
        [{"vessel_type": "tanker"}, {"vessel_type": None}],
        [{"report_month": None}],
    )

    def merge_rows(rows: list[dict]) -> list[int]:
        return merge.merge_delivery(make_df(spark, "bills", rows), table_dir)

    def read_stored_rows() -> list[tuple]:
        return sorted(
            map(
                tuple,
                merge.read_merged_table(spark, table_dir)
                .select("vessel_name", "bill_id")
                .collect(),
            )
        )

    assert not any(map(merge_rows, noop_deliveries)) and not any(tmp_path.iterdir())
    edge_case_rows = [
        {"bill_id": 7},
        {"bill_id": 7},
        {"bill_id": 7, "vessel_name": "A"},
        {"report_month": None},
    ]
    assert merge_rows([*edge_case_rows, {"bill_id": None, "vessel_name": "B"}]) == [
        202101
    ]
    assert (
        not any(map(merge_rows, (*noop_deliveries, edge_case_rows)))
        and current(tmp_path).name == "version=1"
    )
    assert read_stored_rows() == [(UNKNOWN_TOKEN, 7), ("A", 7), ("B", None)]
    assert merge_rows(
        [{"bill_id": 9, "vessel_name": "B"}, {"bill_id": 3, "arrival_date_delay": NAN}]
    ) == [202101]
    assert read_stored_rows() == [(UNKNOWN_TOKEN, 3), ("A", 7), ("B", 9)]


def test_merge_is_atomic_and_rewrites_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    table_dir = str(tmp_path)
    initial_rows = [
        {"bill_id": 5, "report_month": 202101},
        {"bill_id": 6, "report_month": 202102},
    ]
    updates_df = make_df(
        spark,
        "bills",
        [
            {"bill_id": 1, "report_month": 202101},
            {"bill_id": 9, "report_month": 202102},
        ],
    )

    def read_stored_ids() -> list[int]:
        return sorted(
            row.bill_id for row in merge.read_merged_table(spark, table_dir).collect()
        )

    def fail_write(*_) -> None:
        raise OSError("power cut")

    merge.merge_delivery(make_df(spark, "bills", initial_rows), table_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "write_text", fail_write)
        merge.merge_delivery(updates_df, table_dir)
    assert read_stored_ids() == [5, 6]
    assert merge.merge_delivery(updates_df, table_dir) == [202101]
    assert read_stored_ids() == [1, 6]
    assert len(list(tmp_path.glob("*/report_month=202102"))) == 1
    assert merge.list_superseded_partitions(spark, table_dir) == [
        f"{table_dir}/version=1/report_month=202101"
    ]
    shutil.rmtree(tmp_path / "version=1" / "report_month=202101")
    assert read_stored_ids() == [1, 6]
