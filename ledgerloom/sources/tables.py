"""Reading the input tables of a warehouse folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    reader = spark.read
    if name in INPUTS:
        reader = reader.schema(INPUTS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a stream of new files, with its declared schema.

    The table may be one Parquet file or a folder of them; files that land
    later matching ``name*.parquet`` are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")
