"""Read and write file-based tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_FORMATS_BY_EXTENSION = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".orc": "orc",
}
# Values are compared exactly, so CSV must preserve whitespace and embedded newlines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV, JSON Lines or ORC based on the file extension, defaulting to Parquet."""
    reader = (
        spark.read.schema(schema)
        if schema
        else spark.read.option("inferSchema", "true")
    )
    return reader.load(path, **_get_format_options(path))


def write_rows(df: DataFrame, path: str) -> DataFrame:
    """Write a new table in the format given by the file extension, then read it back.

    Fails if the path already exists; existing data is never overwritten.
    """
    df.write.save(path, mode="errorifexists", **_get_format_options(path))
    return df.sparkSession.read.schema(df.schema).load(
        path, **_get_format_options(path)
    )


def _get_format_options(path: str) -> dict[str, str]:
    extension = "." + path.rstrip("/").removesuffix(".gz").rpartition(".")[2]
    file_format = _FORMATS_BY_EXTENSION.get(extension.lower(), "parquet")
    return {"format": file_format, **(_CSV_OPTIONS if file_format == "csv" else {})}
