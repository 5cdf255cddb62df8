"""Merge the many small files that landing leaves into few large ones.

A landed folder belongs to the stream that fills it, which keeps its own record of
the files.  Compaction leaves that folder alone and works beside it::

    <root>/compacted/<target>/rows-<id>/        merged rows
    <root>/compacted/<target>/files/version=n/  which files make up the table since the n-th compaction

``read_table`` takes the merged files, and every landed file that is not merged yet.
The list of files is written last, so a compaction that stops half-way changes
nothing for readers.  Files that are large already are not written again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.records import TARGETS
from questlog.plans.landing import read_landed, target_schema
from questlog.sources.workspace import path_exists

# Size of a merged file; files of half that size stay as they are.
MERGED_BYTES = 128 << 20
FILES_SCHEMA = "path string, bytes bigint, merged_away boolean, version int"


def _home(root: str, target: str) -> str:
    return f"{root.rstrip('/')}/compacted/{target}"


def _files_of(rows: DataFrame) -> DataFrame:
    """``path`` and ``bytes`` of the files that hold ``rows``."""
    return rows.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).distinct()


def _last_compaction(spark: SparkSession, root: str, target: str) -> tuple[int, DataFrame]:
    """Its version, 0 if there is none, and its list of files."""
    folder = f"{_home(root, target)}/files"
    if not path_exists(spark, folder):
        return 0, spark.createDataFrame([], FILES_SCHEMA)
    listed = spark.read.schema(FILES_SCHEMA).parquet(folder)
    version = listed.agg(F.max("version")).first()[0] or 0
    return version, listed.where(F.col("version") == version)


def table_files(spark: SparkSession, root: str, target: str) -> DataFrame:
    """``path`` and ``bytes`` of the files that make up one landed output; files without rows are left out."""
    _, listed = _last_compaction(spark, root, target)
    landed = _files_of(read_landed(spark, root, target)).join(listed, "path", "left_anti")
    return landed.union(listed.where("not merged_away").select("path", "bytes"))


def _read(spark: SparkSession, target: str, paths: list[str]) -> DataFrame:
    schema = target_schema(target)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Every landed row of ``target`` exactly once, from merged files where there are any."""
    return _read(spark, target, [row.path for row in table_files(spark, root, target).collect()])


def compact(spark: SparkSession, root: str, target: str, merged_bytes: int = MERGED_BYTES) -> None:
    """Merge the small files of one landed output into files of about ``merged_bytes``."""
    small = table_files(spark, root, target).where(F.col("bytes") < merged_bytes / 2).collect()
    if len(small) < 2:
        return
    folder = f"{_home(root, target)}/rows-{uuid.uuid4().hex[:12]}"
    count = math.ceil(sum(row.bytes for row in small) / merged_bytes)
    _read(spark, target, [row.path for row in small]).coalesce(count).write.parquet(folder)

    version, listed = _last_compaction(spark, root, target)
    gone = spark.createDataFrame([(row.path, row.bytes) for row in small], "path string, bytes bigint")
    merged = _files_of(_read(spark, target, [folder]))
    kept = listed.select("path", "bytes", "merged_away").join(gone, "path", "left_anti")
    files = kept.union(gone.select("*", F.lit(True))).union(merged.select("*", F.lit(False)))
    files.coalesce(1).write.parquet(f"{_home(root, target)}/files/version={version + 1}")


def for_each_output(spark: SparkSession, step: Callable[[str], object], targets=TARGETS) -> list:
    """What ``step`` gives for each landed output, all at the same time: merging one seldom keeps a cluster busy."""
    with ThreadPoolExecutor(len(targets)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step), target) for target in targets]]
