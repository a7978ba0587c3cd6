"""Round-trip tests for saving and loading models."""

import numpy as np
import pytest

from tillcast.llm.byte_network import ByteNetwork
from tillcast.llm.model_store import (
    load_dictionaries,
    load_network,
    save_dictionaries,
    save_network,
)


def test_latest_saved_network_round_trips_exactly(spark, tmp_path):
    path = str(tmp_path / "network")
    with pytest.raises(FileNotFoundError):
        load_network(spark, path)
    for seed in (0, 1):
        save_network(
            spark,
            network := ByteNetwork.untrained(np.random.default_rng(seed), 0.7),
            path,
        )
    for loaded, saved in zip(load_network(spark, path), network, strict=True):
        np.testing.assert_array_equal(loaded, saved, strict=True)


@pytest.mark.parametrize(
    "dictionaries", [{"zz": b"\xff\x00la li", "aa": b"", "mm": "prö".encode()}, {}]
)
def test_dictionary_round_trip_preserves_bytes_and_order(spark, tmp_path, dictionaries):
    save_dictionaries(spark, dictionaries, path := str(tmp_path / "languages"))
    assert list(load_dictionaries(spark, path).items()) == list(dictionaries.items())
