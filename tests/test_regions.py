"""Regions of made-up cells: every law of their borders, and the order within their files."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq
import pytest

from lumberyard.operators.regions import key_regions, write_regions

CELLS = "row_key string, family string, qualifier string, version long, value string"


def cells_of(spark, sizes: dict[str, int]):
    rows = [(key, "cf1", f"q{i % 3}", i, None) for key, n in sizes.items() for i in range(n)]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, CELLS)


@pytest.mark.parametrize("sizes", [
    {f"{i:03}": 1 + i % 5 for i in range(200)},
    # One key with most cells, and two large ones side by side at the end.
    {f"{i:03}": 2 for i in range(40)} | {"017": 900},
    {f"{i:03}": 1 for i in range(30)} | {"y": 50, "z": 400},
    {"": 3, "a": 1, "é": 9, "\U0001f600": 2, "￿": 1},
    {f"k{i:02}": 3 ** (i % 7) for i in range(16)},
    {"only": 5},
    {},
], ids=["even", "giant", "large-last", "few", "sixteen", "one", "none"])
def test_regions_are_whole_full_and_of_like_size(spark, sizes):
    got = sorted(key_regions(cells_of(spark, sizes)).collect())
    wanted = min(16, len(sizes))
    assert [r["region"] for r in got] == list(range(wanted))
    if not got:
        return
    assert got[0]["start_key"] == "" and got[-1]["end_key"] == ""
    assert [r["end_key"] for r in got[:-1]] == [r["start_key"] for r in got[1:]]
    for r in got:
        inside = [n for key, n in sizes.items() if key.encode() >= r["start_key"].encode()
                  and (r["region"] == wanted - 1 or key.encode() < r["end_key"].encode())]
        assert (len(inside), sum(inside)) == (r["row_keys"], r["cells"]) and inside
        assert r["cells"] <= sum(sizes.values()) / wanted + max(inside)


def test_each_region_is_one_ordered_file(spark, tmp_path):
    cells = cells_of(spark, {f"{i:03}": 4 for i in range(50)})
    regions = key_regions(cells, 5).orderBy("region").collect()
    write_regions(cells, [r["start_key"] for r in regions], str(tmp_path / "out"))
    for r in regions:
        (file,) = glob.glob(str(tmp_path / "out" / f"region={r['region']}" / "*.parquet"))
        rows = [(c["row_key"], c["family"], c["qualifier"], -c["version"]) for c in pq.ParquetFile(file).read().to_pylist()]
        assert len(rows) == r["cells"] and rows == sorted(rows) and rows[0][0] >= r["start_key"]
