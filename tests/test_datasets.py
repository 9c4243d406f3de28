"""Tests that splits, samples and shuffles are exactly sized, unbiased and deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.operators import lot_cuts, splits
from quayside.operators.sampling import shuffle_into_batches
from quayside.plans import datasets, preparation_sql
from quayside.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    current,
    load,
    read_json,
    to_records,
    run_duckdb_sql,
)

KEY_COLUMNS = ["shipment_id"]


def assert_exact_split_sizes(
    rows: list[dict], stratify_column: str | None, train_val_pct: int, train_pct: int
) -> None:
    train_val_rows = [row for row in rows if row["split_name"] != "test"]
    train_rows = [row for row in train_val_rows if row["split_name"] == "train"]
    for population, selected, percent in (
        (rows, train_val_rows, train_val_pct),
        (train_val_rows, train_rows, train_pct),
    ):
        assert len(selected) == len(population) * percent // 100
        selected_counts = Counter(row.get(stratify_column) for row in selected)
        for stratum, size in Counter(
            row.get(stratify_column) for row in population
        ).items():
            assert (
                abs(selected_counts[stratum] - size * len(selected) / len(population))
                < 1
            )


@pytest.mark.parametrize(
    ("query", "stratum", "kept_pct", "train_pct"),
    [
        (datasets.split_final_stratified, "y_dpd_delayed", 99, 100),
        (datasets.split_three_way_by_class, "y_dpd_delayed", 90, 90),
        (datasets.split_three_way_by_flag, "y_be_delayed", 90, 90),
        (datasets.split_unstratified, None, 80, 85),
    ],
)
def test_split_job(spark, any_data_dir, tmp_path, query, stratum, kept_pct, train_pct):
    rows = to_records(query(spark, any_data_dir, str(tmp_path)))
    assert_exact_split_sizes(rows, stratum, kept_pct, train_pct)
    version_dir = current(tmp_path / "split")
    assert +Counter(read_json(version_dir / "summary.json")) == Counter(
        row["split_name"] for row in rows
    )
    assert_same_rows(
        spark.read.parquet(str(version_dir / "rows")).drop("split_name"),
        load(any_data_dir, "shipments"),
    )


def test_split_by_bill_keeps_containers_in_same_split(spark, any_data_dir, tmp_path):
    bills = to_records(
        datasets.split_by_bill(spark, any_data_dir, str(tmp_path))
        .drop("container_pos")
        .distinct()
    )
    assert len(bills) == len({bill["bill_id"] for bill in bills})
    assert_exact_split_sizes(bills, "y_dpd_delayed", 90, 90)
    output_df = spark.read.parquet(str(current(tmp_path / "split") / "rows"))
    assert_same_rows(
        output_df.drop("split_name"),
        run_duckdb_sql(preparation_sql.MODEL_TABLE, any_data_dir),
    )


def test_split_leakage_counts_held_out_rows_duplicating_training_features(
    spark, any_data_dir
):
    expected = []
    for policy in ("by_class", "by_month"):
        features = defaultdict(list)
        for row in to_records(
            splits.POLICIES[policy].assign(
                read_table(spark, any_data_dir, "shipments"), KEY_COLUMNS
            )
        ):
            features[row["split_name"]].append(tuple(brute_force.filled(row).values()))
        train_features = set(features["train"])
        for split_name in ("val", "test"):
            n_rows = len(features[split_name])
            n_duplicates = sum(row in train_features for row in features[split_name])
            counts = {
                "n_rows": n_rows,
                "n_twins": n_duplicates,
                "twin_share": n_duplicates / n_rows,
            }
            expected.append({"policy": policy, "split_name": split_name, **counts})
    assert_same_rows(datasets.split_leakage(spark, any_data_dir), expected)


@pytest.mark.parametrize("n_strata", [3, 10 * lot_cuts.MAX_STRATA])
def test_stratified_split_is_exact_and_independent_of_partitioning(spark, n_strata):
    df = spark.range(5000).selectExpr(
        "id", f"IF(id % 3 = 0, NULL, pmod(hash(id), {n_strata})) AS label"
    )
    policy = splits.RandomSplit(90, 90, stratify="label")
    assigned_rows = to_records(policy.assign(df, ["id"]))
    assert_exact_split_sizes(assigned_rows, "label", 90, 90)
    assert_same_rows(policy.assign(df.repartition(3), ["id"]), assigned_rows)
    assert (
        abs(
            np.mean([row["id"] for row in assigned_rows if row["split_name"] == "test"])
            - 2500
        )
        < 250
    )


def test_split_is_exact_when_cutoff_search_needs_multiple_passes(spark):
    sizes = splits.split_sizes(
        splits.UNSTRATIFIED.assign(spark.range(3_000_001), ["id"])
    )
    assert sizes == {"train": 2_040_000, "val": 360_000, "test": 600_001}


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, (0, 0, 0)), (1, (0, 0, 1)), (3, (1, 1, 1))]
)
def test_split_handles_empty_and_tiny_tables(spark, n_rows, expected):
    assert (
        tuple(
            splits.split_sizes(
                splits.UNSTRATIFIED.assign(spark.range(n_rows), ["id"])
            ).values()
        )
        == expected
    )


def test_different_seeds_produce_different_splits(spark):
    first_df, second_df = (
        splits.RandomSplit(50, seed=seed).assign(spark.range(2000), ["id"])
        for seed in (1, 2)
    )
    assert 900 < first_df.intersect(second_df).count() < 1100


def test_resplitting_overwrites_existing_split_column(spark):
    resplit_df = splits.RandomSplit(50).assign(
        splits.UNSTRATIFIED.assign(spark.range(100), ["id"]), ["id"]
    )
    assert resplit_df.columns == ["id", "split_name"]
    assert splits.split_sizes(resplit_df) == {"train": 50, "val": 0, "test": 50}


def test_rejects_invalid_split_policies():
    with pytest.raises(ValueError, match="percentages"):
        splits.RandomSplit(101)
    with pytest.raises(ValueError, match="test month"):
        splits.MonthSplit(202207, 202207)


def test_sample_has_exact_size_and_is_unbiased(spark, data_dir):
    shipments_by_id = {row["shipment_id"]: row for row in load(data_dir, "shipments")}
    sample = to_records(datasets.sample_shipments(spark, data_dir))
    sampled_ids = {row["shipment_id"] for row in sample}
    assert len(sampled_ids) == 500
    assert_same_rows(sample, [shipments_by_id[key] for key in sampled_ids])
    assert (
        abs(
            np.mean(np.searchsorted(sorted(shipments_by_id), list(sampled_ids)))
            / len(shipments_by_id)
            - 0.5
        )
        < 0.05
    )


def test_sample_returns_all_rows_of_small_table(spark, awkward_dir):
    assert_same_rows(
        datasets.sample_shipments(spark, awkward_dir), load(awkward_dir, "shipments")
    )


def test_shuffle_produces_random_permutation(spark, any_data_dir):
    shuffled_pdf = (
        datasets.shuffled_batches(spark, any_data_dir).orderBy("shipment_id").toPandas()
    )
    assert sorted(shuffled_pdf.shuffle_pos) == list(
        range(len(load(any_data_dir, "shipments")))
    )
    assert abs(
        np.corrcoef(shuffled_pdf.index, shuffled_pdf.shuffle_pos)[0, 1]
    ) < 4 / np.sqrt(len(shuffled_pdf))


def test_batches_have_expected_sizes_and_are_independent_of_partitioning(spark):
    batches = to_records(
        shuffle_into_batches(spark.range(1050), ["id"], batch_size=100)
    )
    assert Counter(row["batch_no"] for row in batches) == {
        **dict.fromkeys(range(10), 100),
        10: 50,
    }
    assert_same_rows(
        shuffle_into_batches(spark.range(1050).repartition(3), ["id"], batch_size=100),
        batches,
    )
