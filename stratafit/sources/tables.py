"""Read input tables and write results on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafit.execution import resolve_hadoop_path
from stratafit.sources.schemas import TABLE_SCHEMAS, get_csv_header

# Input types that are accepted and cast to each expected type.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a Hadoop glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed write."""
    return bool(list_paths(spark, f"{path}/_SUCCESS"))


def require_columns(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Validate ``rows`` against ``schema`` without a scan, then select and cast its columns."""
    if rows.dtypes == list(schema.items()):
        return rows
    actual_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) not in {dtype, *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return rows.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def read_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files that share a header.

    If ``schema`` is given, match its columns by header, ignoring order and case, and cast them.
    Otherwise, read all columns and infer their types.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, inferSchema=schema is None
    )
    if schema is None:
        return raw_df
    column_by_header = {
        header: name for name in schema for header in (name, get_csv_header(name))
    }
    typed_df = raw_df.selectExpr(
        *(
            f"CAST(`{header}` AS {schema[name]}) AS `{name}`"
            for header in raw_df.columns
            if (name := column_by_header.get(header.lower()))
        )
    )
    return require_columns(typed_df, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and validate ``NAME.parquet`` in ``data_dir``, or else ``NAME.csv`` with a header."""
    schema = TABLE_SCHEMAS[name]
    if list_paths(spark, f"{data_dir}/{name}.parquet"):
        return require_columns(spark.read.parquet(f"{data_dir}/{name}.parquet"), schema)
    if list_paths(spark, f"{data_dir}/{name}.csv"):
        return read_csv(spark, f"{data_dir}/{name}.csv", schema)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv.")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and read the result back."""
    return _write(rows, path, "parquet", partition_by)


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with CSV files that include a header and read the result back."""
    options = {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return _write(rows, path, "csv", partition_by, **options)


def write_if_absent(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if no earlier run committed it."""
    return (
        spark.read.parquet(path)
        if is_committed(spark, path)
        else write_table(build_df(), path)
    )


def _write(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str],
    **options: str,
) -> DataFrame:
    rows.write.save(
        path, file_format, "overwrite", list(partition_by) or None, **options
    )
    written_df = rows.sparkSession.read.load(path, file_format, rows.schema, **options)
    return written_df.select(*rows.columns) if partition_by else written_df
