"""CSV files in and out, and the parsers of their cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispensary.functions.text import parse_quantity, parse_sale_timestamp
from dispensary.sources.exports import write_csv


def test_cells_that_look_almost_right(spark):
    row = spark.range(1)
    quantity = lambda text: row.select(parse_quantity(F.lit(text))).first()[0]
    assert [quantity(t) for t in ("9007199254740993.5", "-4.9", "1e2", "abc", "9223372036854775808")] == [
        9007199254740993, -4, 100, None, None
    ]
    exact = {
        "0.99999999999999999999": 0, "-7.99999999999999999999999e0": -7, "12345.678e2": 1234567, "5e-400": 0, "0e99999999999": 0,
        ".5e1": 5, "1e99999999999": None, "1e-99999999999": 0, "922337203685477580.7e1": 9223372036854775807, "9.3e18": None,
        "000000000000000000000012.5": 12, "+3.": 3,
    }
    assert {t: quantity(t) for t in exact} == exact
    time = lambda text: row.select(parse_sale_timestamp(F.lit("2024-01-05"), F.lit(text))).first()[0]
    assert time("10:10:59") is not None
    assert time("10:10:60") is None and time("10:10:10\n") is None


def test_written_cells_keep_their_spaces(spark, scratch):
    rows = spark.createDataFrame([(" a ", 'x"y'), ("\tb", "")], "name string, note string")
    write_csv(rows, f"{scratch}/out", order=["name"])
    back = spark.read.option("header", "true").option("escape", '"').option("emptyValue", "").csv(f"{scratch}/out")
    assert sorted((r.name, r.note or "") for r in back.collect()) == sorted((r.name, r.note) for r in rows.collect())
