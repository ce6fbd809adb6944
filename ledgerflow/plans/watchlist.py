"""Watch-list delta files in continuation-row layout.

A record's first line carries its id in ``c0`` and its single-valued fields;
later lines of the record fill only the multi-valued fields (aliases, roles,
relations). These jobs fill the blanks, collapse records to one row each and
link related records into networks. Every step that needs file order uses the
blocked operators of :mod:`ledgerflow.operators.ordered`, so one very long file
or record never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.operators.ordered import forward_fill, forward_fill_within
from ledgerflow.session import read_table, run_folder
from ledgerflow.sinks.files import write_csv

FIELDS = [f"c{i}" for i in range(20)]
ORDER = "line_no"
FILE = "src_file"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sparse_records")


def fill_down_files(lines: DataFrame) -> DataFrame:
    """Forward-fill every field down each file and number the lines of each file from 0 (one pass)."""
    return forward_fill(lines, FIELDS, ORDER, groups=[FILE], index_as="row_index")


def fill_sparse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank fields down each delta file (crossing record boundaries) and write one CSV per file.

    Each file's rows are shuffled to one writer task and written in line order,
    with the 0-based row number first and a header line.
    """
    out = run_folder(spark, "fill_sparse_records")
    filled = fill_down_files(_records(spark, data_dir)).select(FILE, "row_index", ORDER, *FIELDS)
    filled.write.parquet(f"{out}/filled")
    result = spark.read.parquet(f"{out}/filled")
    by_file = result.repartition(FILE).sortWithinPartitions(FILE, "row_index")
    write_csv(by_file.select(FILE, "row_index", *FIELDS), f"{out}/csv", partition_by=[FILE])
    return result


FILL_SPARSE_RECORDS_SQL = "SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY line_no) - 1 AS row_index, line_no, " + ", ".join(
    f"last_value({c} IGNORE NULLS) OVER (PARTITION BY src_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
    for c in FIELDS
) + " FROM sparse_records"


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Add ``_rec``: (line_no, c0) of the record's first line; NULL before the file's first record."""
    marked = lines.withColumn("_rec", F.when(F.col("c0").isNotNull(), F.struct(F.col(ORDER).alias("at"), F.col("c0").alias("id"))))
    return forward_fill(marked, ["_rec"], ORDER, groups=[FILE])


def fill_within_records(lines: DataFrame) -> DataFrame:
    """Forward-fill fields within each record only (a record starts where c0 is set).

    Uses the segment-aware fill, so a record never inherits a value from the one
    before and no window ever holds a whole record.
    """
    filled = forward_fill_within(lines, FIELDS, ORDER, restart_on="c0", groups=[FILE], segment_as="_start")
    # c0 is filled within its record, so it carries the record's id on every line.
    return filled.withColumn("record_id", F.when(F.col("_start").isNotNull(), F.col("c0"))).drop("_start")


def fill_sparse_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank fields within each record, so no record inherits from the one before."""
    filled = fill_within_records(_records(spark, data_dir))
    return filled.select(FILE, ORDER, "record_id", *FIELDS)


_RECORD_START_SQL = """
SELECT *, last_value(CASE WHEN c0 IS NOT NULL THEN line_no END IGNORE NULLS)
            OVER (PARTITION BY src_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec_start
FROM sparse_records
"""

FILL_SPARSE_BY_RECORD_SQL = f"""
WITH r AS ({_RECORD_START_SQL})
SELECT src_file, line_no,
       CASE WHEN rec_start IS NOT NULL THEN first_value(c0) OVER (PARTITION BY src_file, rec_start ORDER BY line_no) END AS record_id,
       """ + ",\n       ".join(
    f"CASE WHEN rec_start IS NULL THEN {c} ELSE last_value({c} IGNORE NULLS) OVER "
    f"(PARTITION BY src_file, rec_start ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS {c}"
    for c in FIELDS
) + "\nFROM r"


def record_rollup(lines: DataFrame) -> DataFrame:
    """One row per record: first-line fields and the record's aliases, roles and relations in line order."""
    started = _with_record_start(lines).where(F.col("_rec").isNotNull())

    def ordered_values(c: str):
        items = F.collect_list(F.when(F.col(c).isNotNull(), F.struct(F.col(ORDER).alias("at"), F.col(c).alias("v"))))
        return F.transform(F.array_sort(items), lambda x: x["v"])

    head = F.min_by(F.struct("c1", "c2", "c7", "c8"), F.col(ORDER))
    agg = started.groupBy(FILE, F.col("_rec.at").alias("first_line")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.first(F.col("_rec.id")).alias("record_id"),
        head.alias("_head"),
        ordered_values("c3").alias("aliases"),
        ordered_values("c4").alias("roles"),
        ordered_values("c5").alias("relations"),
    )
    return agg.select(
        FILE, "first_line", "lines", "record_id",
        F.col("_head.c1").alias("record_type"), F.col("_head.c2").alias("name"),
        F.col("_head.c7").alias("birth_date"), F.col("_head.c8").alias("country"),
        "aliases", "roles", "relations",
    )


def sparse_record_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each continuation-row record into one row with its lists of values."""
    return record_rollup(_records(spark, data_dir))


SPARSE_RECORD_ROLLUP_SQL = f"""
WITH r AS ({_RECORD_START_SQL})
SELECT src_file, rec_start AS first_line, count(*) AS lines,
       max(CASE WHEN line_no = rec_start THEN c0 END) AS record_id,
       max(CASE WHEN line_no = rec_start THEN c1 END) AS record_type,
       max(CASE WHEN line_no = rec_start THEN c2 END) AS name,
       max(CASE WHEN line_no = rec_start THEN c7 END) AS birth_date,
       max(CASE WHEN line_no = rec_start THEN c8 END) AS country,
       coalesce(list(c3 ORDER BY line_no) FILTER (WHERE c3 IS NOT NULL), []) AS aliases,
       coalesce(list(c4 ORDER BY line_no) FILTER (WHERE c4 IS NOT NULL), []) AS roles,
       coalesce(list(c5 ORDER BY line_no) FILTER (WHERE c5 IS NOT NULL), []) AS relations
FROM r WHERE rec_start IS NOT NULL
GROUP BY src_file, rec_start
"""


RELATED_TO_PATTERN = r"^related to ([0-9]+)\z"


def record_networks(lines: DataFrame) -> DataFrame:
    """Networks of records linked by 'related to N' references, as connected components."""
    started = _with_record_start(lines).where(F.col("_rec").isNotNull())
    ids = started.select(F.col("_rec.id").alias("record_id")).distinct()

    def node(text):
        return F.struct(text.cast("decimal(38,0)").alias("num"), text.alias("id"))

    refs = started.where(F.col("c5").rlike(RELATED_TO_PATTERN)).select(
        F.col("_rec.id").alias("a"), F.regexp_extract("c5", RELATED_TO_PATTERN, 1).alias("b")
    ).distinct()
    refs = refs.join(ids.withColumnRenamed("record_id", "b"), "b", "left_semi")
    nodes = ids.select(node(F.col("record_id")).alias("node"))
    edges = refs.select(node(F.col("a")).alias("src"), node(F.col("b")).alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node.id").alias("record_id"), F.col("label.id").alias("group_id"), "group_size"
    )


def related_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watch-list record with the network it belongs to and the network's size."""
    return record_networks(_records(spark, data_dir))
