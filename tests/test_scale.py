"""Scalability tests: efficient query plans, bounded collects, deterministic tasks and shared storage."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside import workspace
from quayside.operators import distributions, lookup, roc, splits
from quayside.plans import evaluation, preparation
from quayside.session import get_default_parallelism, overridden, repartition_if_needed
from quayside.sources.tables import read_table, write_table
from tests.support import get_physical_plan


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_bill_reports_push_down_filters_and_prune_columns(spark, small_data_dir):
    plan = get_physical_plan(preparation.lateness_by_port_month(spark, small_data_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(vessel_type,container_ship\)", plan)
    assert "consignee" not in plan and "bill_id" not in plan


def test_binary_metrics_read_four_columns_and_shuffle_once(spark, small_data_dir):
    plan = get_physical_plan(evaluation.binary_metrics(spark, small_data_dir))
    assert (
        "ReadSchema: struct<model_name:string,split_name:string,y_be_delayed:int,proba_delay:double>"
        in plan
    )
    assert count_operators(plan, "Exchange") == 1


def test_exact_split_avoids_sort_and_shuffle(spark, small_data_dir):
    split_df = splits.THREE_WAY_BY_CLASS.assign(
        read_table(spark, small_data_dir, "shipments"), ["shipment_id"]
    )
    assert not re.search("Exchange|Sort|Window", get_physical_plan(split_df))


@pytest.mark.parametrize(
    "ranking", [roc.roc_curve, roc.flag_auc, distributions.medians]
)
def test_exact_rank_metrics_scan_scores_once(spark, small_data_dir, ranking):
    n_read = spark.sparkContext.accumulator(0)
    scores_df = read_table(spark, small_data_dir, "scores")

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    ranking(scores_df.mapInArrow(count_rows, scores_df.schema)).collect()
    assert n_read.value == scores_df.count()


def test_shuffle_lookup_spreads_only_hot_tokens_across_partitions(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', string(id % 1000)) AS name"
    )
    lookup_df = df.selectExpr(
        "'name' AS feature", "name AS token", "length(name) AS size"
    ).distinct()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, {lookup.BROADCAST_LIMIT_SETTING: "0", **settings}):
        joined_df = lookup.lookup_tokens(
            df, lookup_df, {"name": F.col("name")}, "size", row_key=["id"]
        )
        joined_df = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    partitions_per_token = joined_df.groupby("name").task.nunique()
    assert (
        len(joined_df) == 30_000
        and (joined_df.name_size == joined_df.name.str.len()).all()
    )
    assert partitions_per_token.pop("hot") == 8 and set(partitions_per_token) == {1}


def test_join_aggregate_splits_skewed_key_across_partitions(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS load"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, settings):
        joined_df = lookup.join_aggregate(df, df.groupBy("key").count(), "key")
        partitions_per_key = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .groupby("key")
            .task.nunique()
        )
    assert partitions_per_key[-1] > 1 and len(partitions_per_key) == 133_334


def test_repartition_is_skipped_when_parallelism_is_sufficient(spark, tmp_path):
    stored_df = write_table(
        spark.range(1000, numPartitions=get_default_parallelism(spark)),
        str(tmp_path / "rows"),
    )
    assert repartition_if_needed(stored_df, ["id"]) is stored_df


def test_scratch_space_cleans_up_only_its_own_tables(spark, tmp_path):
    (tmp_path / "other").mkdir()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workspace, "shared_root", lambda session: str(tmp_path))
        with workspace.scratch_space(spark) as scratch:
            materialized_df = workspace.materialize(
                scratch.store(spark.range(3), "step"), "result"
            )
            with pytest.raises(KeyError):
                scratch.release(materialized_df)
            raise InterruptedError
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "other",
        "result",
    ]
    assert materialized_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_session(master: str, settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        workspace.shared_root(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert workspace.shared_root(make_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(make_session("yarn", {}))
