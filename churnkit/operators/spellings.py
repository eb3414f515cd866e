"""Bringing the spellings of one value together.

Two values of a column are spellings of one value if they are equal but for case,
white space, punctuation and the way accents are composed. Values are counted
first, so only distinct ones are compared, whatever the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bare(value: str) -> str:
    """What all spellings of a value have in common."""
    letters = unicodedata.normalize("NFC", value).lower()
    return "".join(c for c in letters if not (c.isspace() or unicodedata.category(c).startswith("P")))


def spelling_changes(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The values to replace: column, old and new spelling, and the rows that hold the old one.

    Each value becomes its most frequent spelling in the column, on a tie the
    first in code-point order. A value of which nothing is left becomes NULL.
    """

    @F.pandas_udf("string")
    def common(values: pd.Series) -> pd.Series:
        return values.map(bare)

    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("old")) for c in columns]) \
        .cast("array<struct<column:string,old:string>>")
    counts = rows.select(F.inline(values)).where("old IS NOT NULL").groupBy("column", "old").agg(F.count("*").alias("rows"))
    spelled = counts.withColumn("common", common("old"))
    first = F.min(F.struct(-F.col("rows"), "old")).over(Window.partitionBy("column", "common"))
    return spelled.withColumn("new", F.when(F.col("common") != "", first["old"])) \
        .where(~F.col("old").eqNullSafe(F.col("new"))).select("column", "old", "new", "rows")


def replace_spellings(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with the changes made; all rows and columns stay.

    Columns without changes are not touched. Each other one is joined with its own
    changes, which Spark sends to all tasks only where their size allows it.
    """
    changed = {r["column"] for r in changes.select("column").distinct().collect()}
    out = rows
    for c in [c for c in rows.columns if c in changed]:
        own = changes.where(F.col("column") == c).select(F.col("old").alias("__old"), F.col("new").alias("__new"))
        out = out.join(own, F.col(c) == F.col("__old"), "left") \
            .withColumn(c, F.when(F.col("__old").isNull(), F.col(c)).otherwise(F.col("__new"))).drop("__old", "__new")
    return out.select(*rows.columns)
