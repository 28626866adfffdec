"""Repository ZIP archives stored as rows, unpacked on the executors.

``expand_archives`` reads each archive in memory with Python's ``zipfile``
inside ``mapInArrow``, never extracting to disk. Output batches are flushed
by size so one large archive does not build one huge Arrow batch; the input
side is bounded by Spark's file split size.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = "repo string, fetched_at timestamp, member int, path string, size_bytes long, content string, error string"
_MEMBER_ARROW = pa.schema([
    ("repo", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")), ("member", pa.int32()),
    ("path", pa.string()), ("size_bytes", pa.int64()), ("content", pa.large_string()), ("error", pa.string()),
])
_FLUSH_BYTES = 32 * 1024 * 1024


def _strip_prefix(names: list[str]) -> int:
    """Length of the single top folder prefix ("x/") shared by every entry, else 0."""
    tops = set()
    for n in names:
        if "/" not in n:
            return 0
        tops.add(n.split("/", 1)[0])
        if len(tops) > 1:
            return 0
    return len(next(iter(tops))) + 1 if tops else 0


def _members(repo, fetched_at, data) -> Iterator[tuple]:
    """(member, path, size_bytes, content, error) rows of one archive."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        infos = zf.infolist()
    except Exception as exc:  # an archive that cannot be opened gives one error row
        yield (-1, None, None, None, f"unreadable archive: {type(exc).__name__}: {exc}")
        return
    if all(info.is_dir() for info in infos):
        yield (-2, None, None, None, None)
    cut = _strip_prefix([i.filename for i in infos])
    for k, info in enumerate(infos):
        if info.is_dir():
            continue
        path = info.filename[cut:]
        try:
            raw = zf.read(info)
        except Exception as exc:
            yield (k, path, info.file_size, None, f"unreadable member: {type(exc).__name__}: {exc}")
            continue
        yield (k, path, len(raw), raw.decode("utf-8", errors="replace"), None)


def _expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = {k: [] for k in _MEMBER_ARROW.names}
    size = 0
    for batch in batches:
        cols = batch.to_pydict()
        for repo, at, data in zip(cols["repo"], cols["fetched_at"], cols["content"]):
            for member, path, nbytes, text, err in _members(repo, at, data or b""):
                out["repo"].append(repo)
                out["fetched_at"].append(at)
                out["member"].append(member)
                out["path"].append(path)
                out["size_bytes"].append(nbytes)
                out["content"].append(text)
                out["error"].append(err)
                size += len(text) if text else 0
                if size >= _FLUSH_BYTES:
                    yield pa.RecordBatch.from_pydict(out, schema=_MEMBER_ARROW)
                    out = {k: [] for k in _MEMBER_ARROW.names}
                    size = 0
    yield pa.RecordBatch.from_pydict(out, schema=_MEMBER_ARROW)


def distinct_archives(archives: DataFrame) -> DataFrame:
    """One row per (repo, fetched_at): exact repeated archive rows kept once.

    Rows read straight from files are told apart by their place there, which is the
    same in every evaluation, so only keys need a shuffle. Other rows, such as the
    few picked by a join, are compared by key with their content.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        rows = archives.select("*", place.alias("_place"))
    except AnalysisException:
        return archives.dropDuplicates(["repo", "fetched_at"])
    keep = rows.groupBy("repo", "fetched_at").agg(F.min("_place").alias("_place"))
    return rows.join(keep.select("_place"), "_place", "left_semi").drop("_place")


def expand_members(archives: DataFrame) -> DataFrame:
    """Every member of every given archive row, with its index ``member``.

    An unreadable archive gives one row with -1, one without files a row with -2.
    """
    return archives.select("repo", "fetched_at", "content").mapInArrow(_expand_batches, MEMBER_SCHEMA)


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per file member of each distinct (repo, fetched_at) archive.

    Columns: repo, fetched_at, path (top folder removed when all members share
    one), size_bytes (uncompressed), content (UTF-8, invalid bytes replaced),
    error. An archive that cannot be opened gives one row with only an error.
    """
    members = expand_members(distinct_archives(archives)).where("member >= -1")
    return members.select("repo", "fetched_at", "path", "size_bytes", "content", "error")


def _readable_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        ok = []
        for data in cols["content"]:
            try:
                zipfile.ZipFile(io.BytesIO(data or b"")).infolist()
                ok.append(True)
            except Exception:
                ok.append(False)
        yield pa.RecordBatch.from_arrays([pa.array(cols["repo"], pa.string()), pa.array(ok, pa.bool_())],
                                         names=["repo", "readable"])


def archive_readability(archives: DataFrame) -> DataFrame:
    """Per archive row: repo and whether the content opens as a ZIP file."""
    return archives.select("repo", "content").mapInArrow(_readable_batches, "repo string, readable boolean")
