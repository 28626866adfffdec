"""Reading folders of repository checkouts as a table.

Layout: ``<root>/<owner>/<name>/<path...>``. Spark's own file sources skip
names starting with "." or "_", so hidden files, ``_app.js`` or ``__tests__``
would vanish; this Python data source walks the folders itself and keeps
every regular file, empty ones included.

Planning lists the two repository levels and the first level inside each
repository. Work units are the top-level folders of a repository (plus one
unit for its top-level files), packed into input partitions, so one large
repository is walked by many tasks. The root must be on storage every
executor can read.
"""

from __future__ import annotations

import os
import stat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

CHECKOUT_SCHEMA = "repo string, path string, size_bytes bigint, content string"
UNITS_PER_PARTITION = 128  # starting a task takes as long as reading hundreds of small files


class _UnitBatch(InputPartition):
    """Work units: (repo, top-level folder) to walk, or (repo, None) for the repo's top-level files."""

    def __init__(self, root: str, units: list[tuple[str, str | None]]):
        self.root = root
        self.units = units


class _CheckoutReader(DataSourceReader):
    def __init__(self, root: str, units_per_partition: int):
        self.root = root
        self.units_per_partition = units_per_partition

    def partitions(self):
        units: list[tuple[str, str | None]] = []
        for owner in sorted(os.listdir(self.root)):
            owner_dir = os.path.join(self.root, owner)
            if not os.path.isdir(owner_dir):
                continue
            for name in sorted(os.listdir(owner_dir)):
                repo_dir = os.path.join(owner_dir, name)
                if not os.path.isdir(repo_dir):
                    continue
                repo = f"{owner}/{name}"
                units.append((repo, None))
                with os.scandir(repo_dir) as entries:
                    units.extend((repo, name) for name in sorted(e.name for e in entries if e.is_dir(follow_symlinks=False)))
        step = self.units_per_partition
        return [_UnitBatch(self.root, units[i:i + step]) for i in range(0, len(units), step)] or [
            _UnitBatch(self.root, [])
        ]

    def read(self, partition: _UnitBatch):
        for repo, folder in partition.units:
            top = os.path.join(partition.root, repo)
            if folder is None:
                candidates = [(top, n) for n in sorted(os.listdir(top))]
            else:
                candidates = []
                for cur, dirs, names in os.walk(os.path.join(top, folder)):
                    dirs.sort()
                    candidates.extend((cur, n) for n in sorted(names))
            for cur, n in candidates:
                full = os.path.join(cur, n)
                if not stat.S_ISREG(os.lstat(full).st_mode):
                    continue
                with open(full, "rb") as fh:
                    data = fh.read()
                rel = full[len(top) + 1:].replace(os.sep, "/")
                yield (repo, rel, len(data), data.decode("utf-8", errors="replace"))


class CheckoutTreeSource(DataSource):
    """``spark.read.format("checkout_tree").load(root)``: one row per regular file."""

    @classmethod
    def name(cls) -> str:
        return "checkout_tree"

    def schema(self) -> str:
        return CHECKOUT_SCHEMA

    def reader(self, schema):
        root = self.options.get("path")
        per = int(self.options.get("unitsPerPartition", UNITS_PER_PARTITION))
        return _CheckoutReader(root, per)


def scan_checkout_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file under ``root``/<owner>/<name>/: repo, path, size_bytes, content."""
    spark.dataSource.register(CheckoutTreeSource)
    return spark.read.format("checkout_tree").load(root)
