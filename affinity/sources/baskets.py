"""Basket text: one basket per line, items separated by white space.

Items are taken byte for byte (case, commas and non-ASCII text kept), repeated
items are kept, and lines without a token give no basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.text import whitespace_tokens

BASKET_SCHEMA = "items array<string>"


def parse_baskets(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse a frame of text lines into ``items`` rows."""
    return (lines.select(whitespace_tokens(F.col(column)).alias("items"))
            .where(F.size("items") > 0))


def read_baskets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan basket text files."""
    return parse_baskets(spark.read.text(path).withColumnRenamed("value", "line"))
