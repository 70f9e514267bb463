"""Loading the raw tables from CSV exports with declared schemas.

Files have a header row, comma separators, UTF-8 text and '"' quoting with
doubled inner quotes, so text may hold commas, quotes and LF or CRLF line
breaks.  An empty unquoted field is NULL and a quoted empty field is the empty
string.  Types are never inferred: each table is read with its declared
schema, and records that do not fit it are kept aside in a quarantine with the
file and the line that they begin at.

Spark reads a CSV file with line breaks inside fields in one task and tells no
line numbers.  Here files are read as lines, so many tasks share a large one,
and the number of quotes before a line tells whether it begins a record.  A
quote that is never closed joins the lines up to the next quote.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from .schemas import RAW_DDL, RAW_TABLES

CORRUPT = "_corrupt_record"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": "\u0000",  # never in the data: unquoted empty fields still read as NULL
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each line's quotes and number in its block, and the last line up to it that begins a record.

    That line is _start0 if an even number of quotes stands before the block in its file, else _start1.
    One task reads a block, in order, so the counts go on from batch to batch.
    """
    block, seen, quotes, last = None, 0, 0, [0, 0]
    for batch in batches:
        value, file, start = batch.columns
        codes, starts = file.dictionary_encode().indices.to_numpy(), start.to_numpy()
        cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(value)]):
            if a == b:
                continue
            if (file[a].as_py(), int(starts[a])) != block:
                block, seen, quotes, last = (file[a].as_py(), int(starts[a])), 0, 0, [0, 0]
            own = pc.count_substring(value.slice(a, b - a), '"').to_numpy().astype(np.int64)
            before = quotes + np.cumsum(own) - own
            nr = np.arange(seen + 1, seen + b - a + 1)
            begun = [np.maximum(np.maximum.accumulate(np.where(before % 2 == odd, nr, 0)), last[odd]) for odd in (0, 1)]
            seen, quotes, last = seen + b - a, quotes + int(own.sum()), [int(x[-1]) for x in begun]
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(a, b - a) for c in batch.columns), pa.array(own), pa.array(nr), *(pa.array(x, mask=x == 0) for x in begun)],
                ["value", "_file", "_block", "_quotes", "_nr", "_start0", "_start1"])


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """The CSV records of the files under ``path``: _file, _line (the record's first line, from 1) and record.

    A line begins a record if an even number of quotes stands before it in its
    file.  Quotes are counted within each block of a file first, for both
    cases that the block can begin in; the blocks' totals then tell which holds.
    """
    block = ["_file", "_block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
    lines = stored(lines.mapInArrow(_number_lines, "value string, _file string, _block long, _quotes long, _nr long, "
                                                   "_start0 long, _start1 long"), "csv_lines")

    # One row per block of a file.
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.sum("_quotes").alias("_q"),
                                       F.max("_start0").alias("_last0"), F.max("_start1").alias("_last1")) \
        .withColumns({"_offset": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "_odd": F.coalesce(F.sum("_q").over(earlier), F.lit(0)) % 2})
    last = F.when(F.col("_odd") == 0, F.col("_last0")).otherwise(F.col("_last1")) + F.col("_offset")
    blocks = blocks.withColumn("_open", F.max(last).over(earlier)).select(*block, "_offset", "_odd", "_open")

    start = F.when(F.col("_odd") == 0, F.col("_start0")).otherwise(F.col("_start1")) + F.col("_offset")
    placed = lines.join(F.broadcast(blocks), block).select(
        "_file", "value", "_quotes", (F.col("_nr") + F.col("_offset")).alias("_nr"), F.coalesce(start, "_open").alias("_line"))
    whole = (F.col("_nr") == F.col("_line")) & (F.col("_quotes") % 2 == 0)
    parts = placed.where(~whole).groupBy("_file", "_line").agg(F.array_sort(F.collect_list(F.struct("_nr", "value"))).alias("parts"))
    records = placed.where(whole).select("_file", "_line", F.col("value").alias("record")).unionByName(
        parts.select("_file", "_line", F.array_join("parts.value", "\n").alias("record")))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where(F.col("record") != "")


def read_csv_table(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected records) of one table's CSV export under ``path``.

    Fails if a file's header does not name the declared columns in their order.
    """
    schema = T._parse_datatype_string(RAW_DDL[name])
    header = F.regexp_replace("record", '["\ufeff]', "") == ",".join(schema.names)
    wrong = F.raise_error(F.concat(F.lit(f"The header does not name the columns of {name}: "), "_file")).cast("boolean")
    records = numbered_records(spark, path).where(F.when(F.col("_line") > 1, True).when(header, False).otherwise(wrong))
    ddl = f"{RAW_DDL[name]}, {CORRUPT} string"
    parsed = records.select("_file", "_line", F.from_csv("record", F.lit(ddl), CSV_OPTIONS).alias("row"))
    good = parsed.where(F.col(f"row.{CORRUPT}").isNull()).select(*[F.col("row")[c].alias(c) for c in schema.names])
    bad = parsed.where(F.col(f"row.{CORRUPT}").isNotNull()).select(
        F.lit(name).alias("table_name"), "_file", "_line", F.col(f"row.{CORRUPT}").alias("record"))
    return good, bad


def ingest_csv(spark: SparkSession, csv_root: str, out_root: str,
               tables: Iterable[str] = RAW_TABLES) -> DataFrame:
    """Load each table's CSV export, write it as Parquet, quarantine malformed lines.

    ``csv_root/<table>`` holds one table's CSV files.  Loaded tables go to
    ``out_root/<table>`` and rejected lines to ``out_root/_quarantine``.
    Returns one row per table: table_name, rows_read, rows_rejected.
    """
    out = out_root.rstrip("/")
    loaded = rejected = None
    for name in tables:
        good, bad = read_csv_table(spark, f"{csv_root.rstrip('/')}/{name}", name)
        good.write.mode("overwrite").parquet(f"{out}/{name}")
        rows = spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
        loaded = rows if loaded is None else loaded.unionByName(rows)
        rejected = bad if rejected is None else rejected.unionByName(bad)
    rejected.write.mode("overwrite").parquet(f"{out}/_quarantine")
    kept_aside = spark.read.parquet(f"{out}/_quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return loaded.join(kept_aside, "table_name", "left").select(
        "table_name", "rows_read", F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected"))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a table in the export format ``ingest_csv`` reads (header, quoted text, NULL as nothing)."""
    (df.write.mode("overwrite")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("lineSep", "\n")
     .csv(path))
