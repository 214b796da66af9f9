"""Loading input tables from a folder of Parquet files.

A *table root* is a folder holding one ``<name>.parquet`` per input table.
Each table is projected onto its declared schema: missing columns raise,
extra columns are ignored, and stored types are cast to the declared ones
(for example a zone-less timestamp becomes ``timestamp``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """A table lacks columns its declared schema requires."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: check columns exist, cast, and order them."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required columns {missing}")
    stored = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if stored[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` under its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, SCHEMAS[name], name)


class Inputs:
    """Lazily loaded input tables of one table root; ``tables`` given by name take the place of stored ones."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def ledger(self, name: str) -> DataFrame:
        return getattr(self, name)
