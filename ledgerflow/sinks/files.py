"""File sinks: header CSV in parallel, per-key folders, and single named files.

The CSV options are fixed so text survives a round trip: padding is not trimmed,
quotes inside a field are doubled, and NULL is an empty field.
"""

from __future__ import annotations

import csv
import io
import math
import os
import shutil
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import hadoop_fs

# Writer options that keep every character of a text field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    header: bool = True,
    options: dict[str, str] | None = None,
) -> None:
    """Write header CSV, one file per task (and per key folder with ``partition_by``)."""
    opts = dict(CSV_WRITE_OPTIONS, header=str(header).lower(), **(options or {}))
    writer = df.write.mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_csv_spread(df: DataFrame, path: str, partitions: int, mode: str = "errorifexists") -> None:
    """Spread rows evenly over ``partitions`` tasks (round robin) and write one file each."""
    write_csv(df.repartition(partitions), path, mode=mode)


def spread_by_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = 5_000_000) -> DataFrame:
    """Shuffle ``df`` for a write into key folders: few folders per task, and no task with far more than its share.

    There is a task for every core, and more of them where tasks would get over ``rows_per_task``
    rows. A key with more rows than a task's share is dealt out over several tasks by a hash of
    the row. Fewer keys than tasks can be that large, so their list is broadcast.
    """
    total = df.count()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / rows_per_task))
    share = max(1.0, total / tasks)
    sizes = df.groupBy(*[F.col(k).alias(f"_large_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    large = sizes.where(F.col("_rows") > share).withColumn("_parts", F.ceil(F.col("_rows") / share))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_large_{k}")) for k in keys])
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_parts", F.lit(1)))
    dealt = df.join(F.broadcast(large), same, "left").withColumn("_part", part)
    return dealt.repartition(tasks, *keys, "_part").select(*df.columns)


def write_csv_by_keys(
    df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None, mode: str = "errorifexists",
    max_records_per_file: int | None = None,
) -> None:
    """Write ``key=value`` folders.

    With ``partitions`` the rows are first spread round robin over that many tasks,
    so each folder gets up to that many files. Without it small folders are written
    by one task each and large ones by several (:func:`spread_by_keys`). With
    ``max_records_per_file`` a task starts a new file after that many rows.
    """
    data = df.repartition(partitions) if partitions else spread_by_keys(df, keys)
    options = {"maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else None
    write_csv(data, path, mode=mode, partition_by=keys, options=options)


def data_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the data files directly in ``folder`` (no markers or hidden files)."""
    fs, jpath = hadoop_fs(spark, folder)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(name)
    return sorted(names)


def _on_mounted_disk(spark: SparkSession, folder: str) -> bool:
    return hadoop_fs(spark, folder)[0].getScheme() == "file"


def _disk_path(spark: SparkSession, path: str) -> str:
    return hadoop_fs(spark, path)[1].toUri().getPath()


def _join_parts(spark: SparkSession, parts: dict[str, list[str]], columns: Sequence[str] = ()) -> None:
    """Make each new file named in ``parts`` out of its part files, below a header of ``columns``.

    A task copies one part to its place in the file, so none handles a whole file. All paths
    must be on a disk that every machine mounts.
    """
    header = io.StringIO()
    if columns:
        csv.writer(header, lineterminator="\n").writerow(columns)
    copies = []
    for target, sources in parts.items():
        target = _disk_path(spark, target)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "xb") as file:
            place = file.write(header.getvalue().encode())
        for source in (_disk_path(spark, s) for s in sources):
            copies.append((source, target, place))
            place += os.path.getsize(source)

    def copy(part: tuple[str, str, int]) -> None:
        with open(part[0], "rb") as source, open(part[1], "r+b") as target:
            target.seek(part[2])
            shutil.copyfileobj(source, target, 1 << 20)

    spark.sparkContext.parallelize(copies, max(1, len(copies))).foreach(copy)


def write_single_csv(df: DataFrame, folder: str, name: str, header: bool = True) -> str:
    """Write ``df`` as exactly one CSV file ``<folder>/<name>.csv`` and return its path.

    On a disk that every machine mounts, tasks write parts that are then joined. Other stores take
    a file from one writer only, so there a single task writes all rows.
    """
    spark = df.sparkSession
    target, staging = f"{folder}/{name}.csv", f"{folder}/_staging_{name}"
    fs, staged = hadoop_fs(spark, staging)
    if _on_mounted_disk(spark, folder):
        write_csv(df, staging, header=False)
        _join_parts(spark, {target: [f"{staging}/{part}" for part in data_files(spark, staging, ".csv")]}, df.columns if header else ())
    else:
        write_csv(df.repartition(1), staging, header=header)
        part, = data_files(spark, staging, ".csv")
        if not fs.rename(hadoop_fs(spark, f"{staging}/{part}")[1], hadoop_fs(spark, target)[1]):
            raise RuntimeError(f"could not move the CSV part to {target}")
    fs.delete(staged, True)
    return target


def write_csv_per_folder(df: DataFrame, path: str, key: str) -> None:
    """Write ``key=value`` folders with exactly one header CSV file each; ``path`` must be new.

    Large folders are written in parts and joined, as in :func:`write_single_csv`.
    """
    spark = df.sparkSession
    if not _on_mounted_disk(spark, path):
        write_csv(df.repartition(key), path, partition_by=[key])
        return
    staging = f"{path}/_staging"
    write_csv(df, staging, partition_by=[key], header=False)
    fs, staged = hadoop_fs(spark, staging)
    folders = [status.getPath().getName() for status in fs.listStatus(staged) if status.isDirectory()]
    parts = {f"{path}/{name}/part-00000.csv": [f"{staging}/{name}/{part}" for part in data_files(spark, f"{staging}/{name}", ".csv")]
             for name in folders}
    _join_parts(spark, parts, [c for c in df.columns if c != key])
    fs.delete(staged, True)
