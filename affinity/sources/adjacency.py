"""Friend-list text: ``owner<white space>f1,f2,...`` per line.

A line is cut into white-space separated fields. Field 1 is the owner, field 2
the comma-separated list, later fields are ignored. Ids are decimal 64-bit
integers with an optional sign; list pieces that are not ids are dropped. Lines
without two fields, with a bad owner or with no usable friend give no row.
Repeated lines give repeated rows, and lines of one owner are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.text import id_or_null, whitespace_tokens

ADJACENCY_SCHEMA = "user_id bigint, friends array<bigint>"


def _fields(line: Column) -> Column:
    return whitespace_tokens(line)


def _pieces(fields: Column) -> Column:
    return F.split(F.try_element_at(fields, F.lit(2)), ",", -1)


def _ids(pieces: Column) -> Column:
    return F.filter(F.transform(pieces, id_or_null), lambda x: x.isNotNull())


def parse_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse a frame of text lines into ``(user_id, friends)`` rows."""
    fields = _fields(F.col(column))
    parsed = (lines
              .select(fields.alias("fields"))
              .where(F.size("fields") >= 2)
              .select(id_or_null(F.col("fields")[0]).alias("user_id"),
                      _ids(_pieces(F.col("fields"))).alias("friends")))
    return parsed.where(F.col("user_id").isNotNull() & (F.size("friends") > 0))


def read_adjacency(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan friend-list text files (any number, split across tasks)."""
    return parse_adjacency(spark.read.text(path).withColumnRenamed("value", "line"))


def adjacency_quarantine(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines the reader rejects or trims, with the first reason that applies.

    Reasons, in order: ``blank`` (no field), ``one_field``, ``bad_owner``,
    ``no_friends`` (no list piece is an id) and ``bad_id`` (the line gives a row
    but a non-empty piece was dropped). Empty pieces alone are no reason.
    """
    fields = _fields(F.col(column))
    pieces = _pieces(F.col("fields"))
    n_ids = F.size(_ids(pieces))
    n_nonempty = F.size(F.filter(pieces, lambda p: p != ""))
    reason = (F.when(F.size("fields") == 0, F.lit("blank"))
              .when(F.size("fields") == 1, F.lit("one_field"))
              .when(id_or_null(F.col("fields")[0]).isNull(), F.lit("bad_owner"))
              .when(n_ids == 0, F.lit("no_friends"))
              .when(n_nonempty > n_ids, F.lit("bad_id")))
    return (lines
            .select(F.col(column).alias("line"), fields.alias("fields"))
            .select("line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
