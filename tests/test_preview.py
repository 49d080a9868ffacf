"""Key previews of a metadata folder whose files name their key column differently."""

import os

import pandas as pd
import pytest

from shardalign.plans.preview import preview_metadata_folder


@pytest.fixture()
def metadata(scratch):
    keys = ["000120000", None, "000120003"]
    pd.DataFrame({"image_path": keys, "key": "x"}).to_parquet(f"{scratch}/metadata_0.parquet", index=False)
    pd.DataFrame({"key": ["000130001"]}).to_parquet(f"{scratch}/metadata_1.parquet", index=False)
    pd.DataFrame({"key": pd.Series([], dtype="string")}).to_parquet(f"{scratch}/metadata_3.parquet", index=False)
    open(os.path.join(scratch, "_SUCCESS"), "w").close()
    return scratch


def test_every_file_shows_its_own_key_column(spark, metadata):
    got = {r.src_shard: r for r in preview_metadata_folder(spark, metadata, n=3).collect()}
    assert {s: (r.file_name, r.key_column, r.n_rows, r.example_keys) for s, r in got.items()} == {
        0: ("metadata_0.parquet", "image_path", 3, ["000120000", None, "000120003"]),
        1: ("metadata_1.parquet", "key", 1, ["000130001"]),
        3: ("metadata_3.parquet", "key", 0, []),
    }


def test_a_seed_draws_the_same_rows(spark, metadata):
    first, again = (preview_metadata_folder(spark, metadata, seed=7).orderBy("file_name").collect() for _ in range(2))
    assert first == again
    assert [len(r.example_keys) for r in first] == [2, 1, 0]


def test_a_file_without_keys_is_named(spark, metadata):
    pd.DataFrame({"caption": ["a"]}).to_parquet(f"{metadata}/metadata_4.parquet", index=False)
    with pytest.raises(ValueError, match="metadata_4.parquet"):
        preview_metadata_folder(spark, metadata)
