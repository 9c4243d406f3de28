"""Tests that disk usage, memory usage and scan counts of embedding and training stay low as tables grow."""

import pickle
import threading
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from quayside.operators.lookup import BROADCAST_LIMIT_SETTING
from quayside.plans import training
from quayside.schema import CLASSES, TEXT_FEATURES
from quayside.session import SMALL_ARROW_BATCHES, overridden
from quayside.sources.tables import read_table
from tests.support import write_tables

KEY_COLUMNS = ["shipment_id"]


def generate_skewed_shipments(spark, output_dir, n_rows: int):
    """Generate synthetic shipments where about a third of the rows have place_of_receipt "0"."""
    samples = np.random.default_rng(0).integers(900, size=(n_rows, 3)).tolist()
    shipments = [
        {
            **dict.fromkeys(TEXT_FEATURES, "0"),
            "place_of_receipt": str(place if i % 3 else 0),
            "vessel_name": str(port_call % 7),
            "port_of_unlading": str(port_call % 5),
            "y_be_delayed": int(delay % 6 > 0),
            "y_dpd_delayed": CLASSES[delay % 6],
        }
        for i, (place, port_call, delay) in enumerate(samples)
    ]
    return read_table(spark, write_tables(output_dir, shipments=shipments), "shipments")


def test_saved_classifiers_train_concurrently_and_restore_session_config(
    spark, tmp_path, monkeypatch
):
    start_barrier = threading.Barrier(2, timeout=20)

    def fake_train(*args):
        with overridden(spark, SMALL_ARROW_BATCHES):
            start_barrier.wait()
        raise InterruptedError

    monkeypatch.setattr(training, "train", fake_train)
    monkeypatch.setattr(training, "train_variants", fake_train)
    original_conf = [spark.conf.get(name, None) for name in SMALL_ARROW_BATCHES]
    with pytest.raises(InterruptedError):
        training.evaluate_saved_classifiers(
            spark, write_tables(tmp_path, shipments=[{}]), str(tmp_path)
        )
    assert [spark.conf.get(name, None) for name in SMALL_ARROW_BATCHES] == original_conf


def generate_token_counts(spark, features, n_tokens: int, n_outcomes: int):
    counts = F.array_repeat((F.col("id") % 50 + 1).cast("float"), n_outcomes).alias(
        "counts"
    )
    tokens_df = spark.range(n_tokens).select(
        F.col("id").cast("string").alias("token"), counts
    )
    return tokens_df.withColumn("feature", F.explode(F.lit(list(features))))
