"""Loading the input tables.

Inputs are Parquet tables named after what they hold (``run_info``, ``tracker``,
``tree_files``, ``taxonomy_lines`` ...). Each loader selects only the columns the
operators use, so Parquet scans read no more than needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_SCHEMAS


class Inputs:
    """Named Parquet tables under one folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = INPUT_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class Tables:
    """Input tables given as DataFrames by name, with the same access as ``Inputs``.

    Used when the inputs are read from raw files or live storage rather than staged
    as Parquet tables.
    """

    def __init__(self, spark: SparkSession, **tables: DataFrame):
        self.spark = spark
        self._tables = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise KeyError(f"no input table named {name}")
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
