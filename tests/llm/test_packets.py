"""Tests for packing rows into packets of column arrays and unpacking them."""

import numpy as np
import pytest

from quayside.llm.packets import (
    pack_columns,
    packet_schema,
    serialize_packets,
    unpack_columns,
)


@pytest.mark.parametrize("n_rows", [0, 1, 50_000])
def test_serialized_and_plain_columns_round_trip_in_address_order(n_rows):
    rng = np.random.default_rng(0)
    addresses = rng.integers(0, 3, n_rows)
    columns = {
        "key": rng.integers(-(2**63), 2**63, n_rows),
        "count": rng.integers(0, 1000, n_rows),
        "weight": rng.random(n_rows, np.float32),
        "total": rng.random(n_rows),
    }
    schema = packet_schema("key", "count", "weight", total="double")
    packets = serialize_packets(pack_columns(addresses, **columns), schema)
    assert packets.schema == schema
    for name, values in unpack_columns(packets, columns).items():
        assert np.array_equal(
            values, columns[name][np.argsort(addresses, kind="stable")]
        )
