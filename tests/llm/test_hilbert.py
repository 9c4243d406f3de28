"""Tests for Hilbert curve sharding."""

import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.hilbert import (
    hilbert_index,
    read_ranges,
    shard_by_curve,
    write_shards,
    build_zone_map,
)
from tests.llm.corpus import (
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_records


def assert_balanced_contiguous_shards(rows: list[dict], n_shards: int) -> None:
    sizes = Counter(row["shard"] for row in rows)
    assert set(sizes) <= set(range(n_shards))
    assert (
        max(sizes[shard] for shard in range(n_shards))
        - min(sizes[shard] for shard in range(n_shards))
        <= 1
    )
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["slot"] for row in sorted_rows] == [
        slot for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert all(
        prev["curve_index"] <= curr["curve_index"]
        for prev, curr in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(("n_dims", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_curve_visits_every_cell_once_in_adjacent_steps(spark, n_dims, bits):
    coords = [F.shiftright("id", axis * bits) % (1 << bits) for axis in range(n_dims)]
    path = sorted(
        spark.range(1 << (n_dims * bits))
        .select(hilbert_index(coords, bits), *coords)
        .collect()
    )
    assert [index for index, *_ in path] == list(range(1 << (n_dims * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(path)
    )


def test_range_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id", "exp(id % 32) AS skewed", "format_string('%02d', id div 32) AS name"
    )
    sharded_df = shard_by_curve(grid_df, ["skewed", "name"], 16, key=["id"])
    zone_map_df = build_zone_map(sharded_df, ["skewed", "name"])
    assert (
        zone_map_df.filter("skewed.low <= 5").count()
        == zone_map_df.filter("name.high >= '30'").count()
        == 4
    )

    write_shards(sharded_df, ["skewed", "name"], str(tmp_path))
    filtered_df = read_ranges(
        spark, str(tmp_path), {"skewed": (0, 5), "name": ("30", "99")}
    )
    assert sorted(row.id for row in filtered_df.collect()) == [960, 961, 992, 993]
    assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(filtered_df)


def test_hot_cell_is_split_by_key_regardless_of_partitioning(spark):
    skewed_df = spark.range(1003).selectExpr(
        "id", "if(id % 4 = 0, string(id), 'hot') AS source", "null + id AS nothing"
    )
    results = [
        to_records(
            shard_by_curve(
                skewed_df.repartition(n), ["source", "nothing"], 8, key=["id"]
            )
        )
        for n in (1, 5)
    ]
    assert_balanced_contiguous_shards(results[0], 8)
    assert sorted(results[0], key=str) == sorted(results[1], key=str)


def test_sharding_preserves_edge_case_rows_and_columns(spark, odd_rows):
    docs_df = with_conflicting_columns(make_documents_df(spark, odd_rows))
    rows = to_records(
        shard_by_curve(docs_df, ["lang", "source", "n_chars"], 20, key=["doc_id"])
    )
    assert_balanced_contiguous_shards(rows, 20)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(odd_rows)
    assert {row["position"] for row in rows} == {"own position"}


def test_empty_input_produces_no_shards(spark):
    assert (
        shard_by_curve(
            make_documents_df(spark, []), ["lang", "n_chars"], 8, key=["doc_id"]
        ).collect()
        == []
    )


def test_shards_sample_documents_without_python_udfs(spark, data_dir, sample_documents):
    sharded_df = queries.curve_shards(spark, data_dir)
    assert not uses_python_udf(sharded_df)
    rows = to_records(sharded_df)
    assert_balanced_contiguous_shards(rows, 8)
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc["doc_id"]: (len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in sample_documents
    }
