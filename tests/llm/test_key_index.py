import numpy as np
import pandas as pd
import pytest

from halfstar.llm.hashing import mix
from halfstar.llm.key_index import KeyIndex


def make_fingerprints(n):
    return mix(np.arange(n, dtype=np.uint64)).view(np.int64)


@pytest.mark.parametrize(
    "keys",
    [
        make_fingerprints(0),
        make_fingerprints(1),
        make_fingerprints(5000),
        np.arange(-50, 50),
    ],
)
def test_find_matches_pandas_for_present_and_missing_keys(keys):
    lookup_keys = np.concatenate([make_fingerprints(9000), keys[::-1], keys + 1])
    assert (
        KeyIndex(keys).find(lookup_keys).tolist()
        == pd.Index(keys).get_indexer(lookup_keys).tolist()
    )


def test_few_lookups_fall_back_to_hash_table(monkeypatch):
    probed_keys = []
    get_indexer = pd.Index.get_indexer
    monkeypatch.setattr(
        pd.Index,
        "get_indexer",
        lambda index, keys: probed_keys.extend(keys) or get_indexer(index, keys),
    )
    KeyIndex(make_fingerprints(5000)).find(make_fingerprints(20_000))
    assert len(probed_keys) < 2000
