"""Checkout folders, hotspots, correlations and the collection job."""

import io
import zipfile

import numpy as np
from repolens.operators.snapshots import LATEST_SNAPSHOT_FILES_SQL
from repolens.sources import tables as t
from repolens.sources.checkout import scan_checkout_tree


def test_checkout_tree_lists_hidden_test_and_empty_files(spark, tmp_path):
    files = {
        "own/one/src/a.js": b"x\n", "own/one/.eslintrc.js": b"", "own/one/_app.js": b"y",
        "own/one/__tests__/t.js": b"\xff", "own/one/node_modules/m/i.js": b"z",
        "other/two/.github/w.yml": b"on: push\n", "other/two/README.md": "café".encode(),
    }
    for rel, data in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    got = sorted(tuple(r) for r in scan_checkout_tree(spark, str(tmp_path)).collect())
    want = sorted((rel.split("/", 2)[0] + "/" + rel.split("/", 2)[1], rel.split("/", 2)[2], len(d),
                   d.decode("utf-8", "replace")) for rel, d in files.items())
    assert got == want


def test_small_checkouts_share_a_task(spark, tmp_path):
    # made-up checkouts, with a link that is no file of its own
    for i in range(60):
        (tmp_path / "o" / f"r{i}" / ".hidden").mkdir(parents=True)
        (tmp_path / "o" / f"r{i}" / ".hidden" / "_a.js").write_text("a")
    (tmp_path / "o" / "r0" / "link").symlink_to(tmp_path / "o" / "r1")
    found = scan_checkout_tree(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, found.collect())) == sorted((f"o/r{i}", ".hidden/_a.js", 1, "a") for i in range(60))
