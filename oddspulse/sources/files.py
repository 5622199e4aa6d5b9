"""Readers for input folders."""

from pyspark.sql import DataFrame, SparkSession

from oddspulse.schemas import TableSpec


def table_path(folder: str, spec: TableSpec) -> str:
    """Return a table's path within an input folder. It may be a single file or a folder of files."""
    return f"{folder}/{spec.name}.parquet"


def read_files(
    spark: SparkSession, path: str | list[str], spec: TableSpec
) -> DataFrame:
    """Read Parquet data from one or more paths using the declared schema."""
    return spark.read.load(path, "parquet", spec.ddl)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one table from an input folder."""
    return read_files(spark, table_path(folder, spec), spec)


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Read several tables from an input folder, in the given order."""
    return [read_table(spark, folder, spec) for spec in specs]


def read_stream(
    spark: SparkSession, landing: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder, with at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(spec.ddl)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)
