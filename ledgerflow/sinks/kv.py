"""Key-value sink: write keyed items in parallel within a share of write capacity.

Items are written by ``writers`` parallel tasks. Each task sends its items to a
store client in batches and sleeps as needed to stay within its share of the
table's write capacity. Clients must replace an item with the same key, so a
retried task never adds items; the folder-backed client below achieves that by
naming each batch after its writer and batch number, so a retry overwrites the
same segment.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FolderItemStore:
    """Items as JSON-lines segments in a folder shared by all workers (a path, or a URI such as hdfs:// or s3://).

    ``put`` replaces segment ``<writer>-<batch>`` as a whole (written to a
    temporary name, then renamed), so repeating a batch never duplicates items.
    """

    def __init__(self, root: str):
        local = root.startswith("file:/") and not root.startswith("file://")
        self.root = root.removeprefix("file:") if local else root

    def put(self, writer: int, batch: int, items: list[tuple[str, str]]) -> None:
        store, folder = FileSystem.from_uri(self.root)
        store.create_dir(folder, recursive=True)
        name = f"segment-{writer:05d}-{batch:07d}.json"
        unfinished = f"{folder}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            out.write("".join(f"{doc}\n" for _, doc in items).encode())
        store.move(unfinished, f"{folder}/{name}")


def write_items(
    items: DataFrame,
    key: str,
    store_factory: Callable[[], FolderItemStore],
    writers: int = 6,
    batch_size: int = 10_000,
    capacity_per_second: float | None = None,
    write_share: float = 1.0,
) -> None:
    """Write each row of ``items`` as one JSON item keyed by ``key``.

    Rows are spread over ``writers`` tasks by a hash of the key. Keys must be stored, not drawn
    while writing, so that a repeated task sends the same ones. With
    ``capacity_per_second`` set, each writer sends at most
    ``capacity_per_second * write_share / writers`` items per second.
    """
    per_writer = None if capacity_per_second is None else capacity_per_second * write_share / writers
    docs = items.select(F.col(key).alias("_k"), F.to_json(F.struct(*[F.col(c) for c in items.columns])).alias("_doc"))

    def run(rows: Iterable) -> None:
        from pyspark import TaskContext
        writer = TaskContext.get().partitionId()
        store = store_factory()
        batch, n, started = [], 0, time.monotonic()
        sent = 0
        for row in rows:
            batch.append((row["_k"], row["_doc"]))
            if len(batch) >= batch_size:
                store.put(writer, n, batch)
                sent += len(batch)
                n, batch = n + 1, []
                if per_writer:
                    ahead = sent / per_writer - (time.monotonic() - started)
                    if ahead > 0:
                        time.sleep(ahead)
        if batch:
            store.put(writer, n, batch)

    # In key order, every attempt of a task cuts its items into the same batches. So attempts that
    # overlap replace each other's segments with equal ones and lose nothing.
    docs.repartition(writers, "_k").sortWithinPartitions("_k").foreachPartition(run)


def read_items(spark, root: str, schema: str, key: str) -> DataFrame:
    """The items of a folder store, one per key: the most recently written segment wins.

    This is the store's replace-by-key rule applied on read, so writing an item
    again (a reload with repeatable keys) replaces it rather than adding one.
    """
    raw = spark.read.schema(schema).json(root).withColumns({
        "_written": F.col("_metadata.file_modification_time"), "_segment": F.col("_metadata.file_name"),
    })
    latest = raw.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in raw.columns if c not in (key, "_written", "_segment")]),
                 F.struct("_written", "_segment")).alias("_item")
    )
    return latest.select(key, "_item.*")
