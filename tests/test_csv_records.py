"""Large CSV files read by many tasks. All values are made up."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from churnkit.sources.files import read_csv, write_csv


@pytest.fixture(scope="module")
def export(spark):
    rng = random.Random(8)
    words = ["plain", 'say "hi"', "a,b", "one\ntwo", "\n\n", 'x"\n"y', '"', "", None, " pad ", "Śelvara", "cr\r\nlf", "long " * 60]
    rows = [(k, rng.choice(words), "\n".join(rng.choices(["", "text", '"q"', ","], k=rng.randint(0, 30))), rng.random()) for k in range(1500)]
    frame = spark.createDataFrame(rows, "id int, a string, b string, c double")
    path = os.path.join(tempfile.mkdtemp(), "export")
    write_csv(frame, path, single_file=True)
    return frame, path


@pytest.mark.parametrize("block_bytes", [300, 1_000, 20_000, 1 << 27])
def test_blocks_of_any_size_give_the_same_rows(spark, export, block_bytes):
    """Small blocks cut quoted fields in many places; some lie wholly inside one field."""
    frame, path = export
    settings = {"spark.sql.files.maxPartitionBytes": block_bytes, "spark.sql.files.openCostInBytes": 1}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        back = read_csv(spark, path, frame.schema)
        if block_bytes <= 1_000:
            assert spark.read.text(path).rdd.getNumPartitions() > 100
        assert sorted(back.collect()) == sorted(frame.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_wrong_header_and_wrong_values_fail(spark, export):
    frame, path = export
    with pytest.raises(Exception, match="WrongHeader"):
        read_csv(spark, path, frame.withColumnRenamed("a", "z").schema).collect()
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, path, frame.selectExpr("id", "a", "int(1) AS b", "c").schema).collect()
