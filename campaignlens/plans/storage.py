"""Stamped layer snapshots on any Hadoop-compatible file system.

A snapshot is a folder ``<root>/<layer>/<name>_<YYYYMMDD_HHMMSS>/`` written by one
Spark job.  The job's committer writes ``_SUCCESS`` only after every part file is
in place, so "complete" means "has _SUCCESS".  A complete snapshot is never overwritten:
writing it again fails.  A run that was stopped half-way leaves a folder without the
marker; its restart leaves that folder alone and writes ``<name>_<stamp>.retry1`` and so on.
A snapshot that must lose rows is replaced in the same way, and the newest complete folder counts.

Only folders that this process has written are ever deleted (:func:`remove_own`).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from campaignlens.functions.lineage import checkpoint_dir

STAMP_FORMAT = "%Y%m%d_%H%M%S"
_STAMP_RE = re.compile(r"^(?P<name>.+)_(?P<stamp>\d{8}_\d{6})(\.retry\d+)?$")

# Quote with doubled quotes, keep surrounding spaces (Spark trims them by default), allow line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Snapshots are written once and read a few times, so size counts more than the time to pack them.
PARQUET_OPTIONS = {"compression": "zstd"}


def run_stamp(now: datetime | None = None) -> str:
    """One UTC stamp for every snapshot of a run."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime(STAMP_FORMAT)


def storage_root(spark: SparkSession) -> str:
    """Shared folder the jobs land snapshots in: ``campaignlens.storage.root`` when set,
    otherwise a folder beside the session's checkpoint folder."""
    root = spark.conf.get("campaignlens.storage.root", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/campaignlens"


def fresh_store(spark: SparkSession) -> str:
    """A new, empty storage folder for one end-to-end run."""
    return f"{storage_root(spark)}/store-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def absolute_path(spark: SparkSession, path: str) -> str:
    """The path within its file system, without a slash at the end."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def snapshot_path(root: str, layer: str, name: str, stamp: str) -> str:
    return f"{root}/{layer}/{name}_{stamp}"


def stamp_of(path: str) -> str:
    """The run stamp in a snapshot's folder name."""
    return _STAMP_RE.match(path.rpartition("/")[2]).group("stamp")


def _children(spark: SparkSession, folder: str) -> list:
    """Status of everything directly in a folder; nothing if it does not exist."""
    fs, base = _fs(spark, folder)
    return list(fs.listStatus(base)) if fs.exists(base) else []


def _attempts(spark: SparkSession, root: str, layer: str, name: str, stamp: str) -> dict[int, str]:
    """Every folder begun for a snapshot, by number: 0, then the retries in order."""
    first, found = f"{name}_{stamp}", {}
    for status in _children(spark, f"{root}/{layer}"):
        own, _, retry = status.getPath().getName().partition(".retry")
        if own == first and (retry.isdigit() or not retry):
            found[int(retry or 0)] = f"{root}/{layer}/{status.getPath().getName()}"
    return dict(sorted(found.items()))


def finished_snapshot(spark: SparkSession, root: str, layer: str, name: str, stamp: str) -> str | None:
    """Newest complete folder of a run's snapshot, or None."""
    begun = _attempts(spark, root, layer, name, stamp)
    return next((path for path in reversed(begun.values()) if exists(spark, path + "/_SUCCESS")), None)


def attempts_before(spark: SparkSession, root: str, layer: str, name: str, stamp: str, current: str) -> list[str]:
    """Older folders of the snapshot whose folder ``current`` is read now."""
    paths = list(_attempts(spark, root, layer, name, stamp).values())
    return paths[: paths.index(current)]


_written: set[str] = set()  # folders that this process has written


def replace_snapshot(df: DataFrame, root: str, layer: str, name: str, stamp: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the newest folder of a snapshot.  Readers see the older one until this one is complete."""
    retry = max(_attempts(df.sparkSession, root, layer, name, stamp), default=-1) + 1
    path = snapshot_path(root, layer, name, stamp) + (f".retry{retry}" if retry else "")
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt in ("csv", "parquet"):
        writer = writer.options(**(CSV_OPTIONS if fmt == "csv" else PARQUET_OPTIONS))
    _written.add(path)
    writer.save(path)
    return path


def write_snapshot(df: DataFrame, root: str, layer: str, name: str, stamp: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new snapshot; a complete snapshot of the same stamp makes this fail."""
    if finished_snapshot(df.sparkSession, root, layer, name, stamp):
        raise FileExistsError(f"{root}/{layer} has a complete {name} of {stamp}")
    return replace_snapshot(df, root, layer, name, stamp, fmt)


def remove_own(spark: SparkSession, paths: list[str]) -> list[str]:
    """Delete the folders among ``paths`` that this process has written, and return the others: folders of
    earlier runs are for whoever runs the storage to delete."""
    for path in _written.intersection(paths):
        fs, folder = _fs(spark, path)
        fs.delete(folder, True)
        _written.remove(path)
    return [path for path in paths if exists(spark, path)]


def read_snapshot(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)


def write_version(df: DataFrame, folder: str, number: int) -> None:
    """Store ``df`` as version ``number`` of a table in ``folder``.  It is written beside the others, and
    readers see it once the write has committed; one that was stopped stays unseen."""
    df.write.options(**PARQUET_OPTIONS).parquet(begin_version(folder, number))


def begin_version(folder: str, number: int) -> str:
    """Path for version ``number`` of something that takes several writes; :func:`commit_version` ends it."""
    path = f"{folder}/{number:012d}_{uuid.uuid4().hex[:12]}"
    _written.add(path)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Let readers see a version: all its parts in one step."""
    fs, marker = _fs(spark, path + "/_SUCCESS")
    fs.create(marker, False).close()


@contextmanager
def stored_copy(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as computed once and stored beside the checkpoints until the ``with`` block ends.  The copy is
    compressed, so it is much smaller than a checkpoint or a second shuffle, and Spark knows its size."""
    spark = df.sparkSession
    path = begin_version(f"{checkpoint_dir(spark)}/copies", 0)
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own(spark, [path])


def versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Number and path of every complete version in ``folder``, in order."""
    paths = sorted(f"{folder}/{status.getPath().getName()}" for status in _children(spark, folder))
    return {int(path.rpartition("/")[2].partition("_")[0]): path for path in paths if exists(spark, path + "/_SUCCESS")}


def complete_snapshots(spark: SparkSession, root: str, layer: str, name: str) -> list[tuple[str, str]]:
    """(stamp, path) of every complete snapshot of ``name`` in ``layer``, oldest first."""
    named = (_STAMP_RE.match(status.getPath().getName()) for status in _children(spark, f"{root}/{layer}") if status.isDirectory())
    stamps = sorted({m.group("stamp") for m in named if m and m.group("name") == name})
    found = ((stamp, finished_snapshot(spark, root, layer, name, stamp)) for stamp in stamps)
    return [(stamp, path) for stamp, path in found if path]


def latest_snapshot(spark: SparkSession, root: str, layer: str, name: str) -> tuple[str, str]:
    """(stamp, path) of the newest complete snapshot; an empty layer is an error that says so."""
    found = complete_snapshots(spark, root, layer, name)
    if not found:
        raise FileNotFoundError(f"no complete {name} snapshot in {root}/{layer}: run the previous stage first")
    return found[-1]


def record_run(spark: SparkSession, root: str, layer: str, stamp: str, folders: dict[str, str]) -> None:
    """Make the snapshots of a run readable as one set: ``<layer>/_SUCCESS_<stamp>`` names their folders.
    A set that replaces another gets a record of its own, which appears in one step."""
    made = len(_run_records(spark, root, layer).get(stamp, []))
    marker = f"{root}/{layer}/_SUCCESS_{stamp}" + (f".retry{made}" if made else "")
    fs, draft = _fs(spark, f"{root}/{layer}/_draft_{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps({k: v.removeprefix(f"{root}/") for k, v in folders.items()}), "utf-8"))
    stream.close()
    if not fs.rename(draft, _fs(spark, marker)[1]):
        raise FileExistsError(marker)


def _run_records(spark: SparkSession, root: str, layer: str) -> dict[str, list[str]]:
    """Names of the records of each run, oldest first."""
    found: dict[str, list[tuple[int, str]]] = {}
    for status in _children(spark, f"{root}/{layer}"):
        name = status.getPath().getName()
        if name.startswith("_SUCCESS_") and not status.isDirectory():
            stamp, _, retry = name.removeprefix("_SUCCESS_").partition(".retry")
            found.setdefault(stamp, []).append((int(retry or 0), name))
    return {stamp: [name for _, name in sorted(names)] for stamp, names in sorted(found.items())}


def recorded_runs(spark: SparkSession, root: str, layer: str) -> dict[str, dict[str, str]]:
    """Folders of every complete run of a layer by its stamp, oldest run first."""
    runs = {}
    for stamp, names in _run_records(spark, root, layer).items():
        fs, path = _fs(spark, f"{root}/{layer}/{names[-1]}")
        stream = fs.open(path)
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        runs[stamp] = {name: f"{root}/{folder}" for name, folder in json.loads(text).items()}
    return runs
