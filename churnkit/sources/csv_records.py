"""Records of large CSV files whose quoted fields hold line breaks.

A line break ends a record only outside quotes, and whether a place lies inside
quotes depends on everything before it. So quotes are counted first, for each
block of a file that one task reads. The running counts tell every task whether
its block starts inside a quoted field, and all blocks can then be cut into
records at once. Records that cross the border of a block are put together
from their parts.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECES = "file string, block bigint, part int, starts boolean, ends boolean, record string"


class WrongHeader(ValueError):
    """A CSV file names other columns than declared."""


def csv_records(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of headed CSV files, one string each, without headers and blank lines.

    Quotes inside quoted fields are doubled. A header must lie within the first
    block of its file and, with ``columns``, name exactly these. Records come in
    no particular order.
    """
    lines = spark.read.option("lineSep", "\n").text(path) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block that a task reads, so the table stays small.
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")) \
        .select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        held: list[tuple] = []
        for (file, block, quoted), group in groupby(rows, lambda row: row[:3]):
            for number, piece in enumerate(_pieces((row[3] for row in group), quoted)):
                if number == block == 0:
                    _check_header(piece, columns, file)
                    continue
                held.append((file, block, number, *piece))
                if len(held) >= 10_000:
                    yield _batch(held)
                    held = []
        yield _batch(held)

    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "quoted", "value") \
        .mapInArrow(cut, _PIECES)
    whole = pieces.where("starts AND ends").select("record")
    in_order = Window.partitionBy("file").orderBy("block", "part")
    crossing = pieces.where("NOT (starts AND ends)").withColumn("number", F.sum(F.col("starts").cast("int")).over(in_order)) \
        .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("parts")) \
        .select(F.array_join("parts.record", "\n").alias("record"))
    return whole.unionByName(crossing).where(F.trim("record", F.lit(" \r")) != "")


def _pieces(lines: Iterator[str], quoted: bool) -> Iterator[tuple[bool, bool, str]]:
    """(whether it starts here, whether it ends here, text) of each record in a block."""
    starts, held = not quoted, []
    for line in lines:
        held.append(line)
        quoted ^= line.count('"') % 2 == 1
        if not quoted:
            yield starts, True, "\n".join(held)
            starts, held = True, []
    if held:
        yield starts, False, "\n".join(held)


def _check_header(piece: tuple[bool, bool, str], columns: list[str] | None, file: str) -> None:
    named = next(csv.reader(piece[2].removeprefix("\ufeff").splitlines()), [])
    if not piece[1] or columns is not None and named != columns:
        raise WrongHeader(f"{file} has the columns {named}, declared are {columns}")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["file", "block", "part", "starts", "ends", "record"]
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.string()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
