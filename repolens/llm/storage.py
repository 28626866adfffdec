"""Intermediate tables in the shared folder, stable row addresses and free column names."""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.session import checkpoint_root, configure


class Scratch:
    """Tables that one operator run writes below ``spark.checkpoint.dir``.

    A written table cuts the lineage, survives lost executors and gives every
    later reader the same rows. ``drop`` removes a table of this run once
    nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        configure(spark)
        self._spark = spark
        self._root = f"{checkpoint_root(spark)}/llm/{label}-{uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from there."""
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that ``keep`` wrote; without names, all of them."""
        jvm = self._spark._jvm
        for name in names or sorted(self._made):
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _with_place(df: DataFrame, file: str, row: str) -> DataFrame:
    return df.select("*", F.xxhash64("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))


def as_stored(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` if its rows come straight from Parquet files; else the same rows, written and read again."""
    try:
        _with_place(docs, free_name(docs, "file"), free_name(docs, "row"))
        return docs
    except AnalysisException:
        return scratch.keep(docs, "input")


def addressed(docs: DataFrame, scratch: Scratch, file: str, row: str) -> DataFrame:
    """``docs`` with the columns ``file`` and ``row`` that together name each stored row.

    The address is the Parquet file (as a hash) and the row's place in it, so it
    is the same however often the table is read. To use addresses of one table twice,
    pass what ``as_stored`` returned for it.
    """
    return _with_place(as_stored(docs, scratch), file, row)


def quoted(name: str) -> str:
    """A column name as Spark reads it whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def without_rows(docs: DataFrame, gone: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs``, as ``as_stored`` returned them, without the rows that ``gone`` (file, row) addresses.

    The addresses are written first: a few bytes each, so that Spark knows their size and sends them to
    the texts, unless they are too many for that.
    """
    file, row = free_name(docs, "row_file"), free_name(docs, "row_index")
    gone = scratch.keep(gone.select(F.col("file").alias(file), F.col("row").alias(row)), "gone")
    return addressed(docs, scratch, file, row).join(gone, [file, row], "left_anti").select(*map(quoted, docs.columns))


def text_or_empty(column: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
