"""Reading stored tables with their declared schemas.

A table lives at ``<location>/<name>.parquet`` (a file or a folder of part files). Reading compares the files' own
schema with the declared one and fails on any difference in names or types, rather than casting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from .schemas import schema_of


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declaration."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Reads the table ``name`` stored at ``path`` with its declared schema, which one part file is compared with."""
    declared = schema_of(name)
    # The frame read for the check is the frame returned once it passes, so no file is opened twice.
    df = spark.read.parquet(path)
    found = df.schema
    want = [(f.name, f.dataType) for f in declared.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if want != got:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        retyped = [
            f"{n}: {dict(got)[n].simpleString()} != {t.simpleString()}"
            for n, t in want
            if n in dict(got) and dict(got)[n] != t
        ]
        raise SchemaMismatch(
            f"{name} at {path}: missing {missing}, unexpected {extra}, retyped {retyped}, "
            f"order {[n for n, _ in got]}"
        )
    return df


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Reads ``<location>/<name>.parquet`` with the declared schema of ``name``."""
    return read_path(spark, name, table_path(location, name))


def check_parts(spark: SparkSession, name: str, location: str) -> None:
    """Fails if any part file lacks a declared column, which a read of the whole table would fill with nulls.

    Each file is opened by itself, so this is for the check before a run and not for every read.
    """
    files = read_table(spark, name, location).inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(32) as pool:
            list(pool.map(lambda file: read_path(spark, name, file), files))


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


class Tables:
    """Lazy access to the stored tables of one location, each read once per instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, name, self.location)
        return self._frames[name]
