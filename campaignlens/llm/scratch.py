"""Intermediate tables and samples. Tables are written once to the shared folder and read back.

A written table cuts the lineage: what follows reads its files, so a lost executor costs only the tasks it ran,
and an expensive step (hashing every text) is not repeated by each of its readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written under the session's shared folder."""
    path = new_run_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, always the same ones: those whose columns hash low enough.

    With an id among the columns, copies of one text are drawn one by one.
    """
    share = min(1.0, most / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000)) < int(share * 1_000_000))
