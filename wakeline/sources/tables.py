"""Parquet table readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampType

from wakeline.sources.files import FileSystem, escape_glob_path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, treating time-zone-naive timestamps (as written by pandas) as UTC."""
    df = spark.read.parquet(path)
    ntz_columns = {name for name, dtype in df.dtypes if dtype == "timestamp_ntz"}
    if not ntz_columns:
        return df
    fields = [
        StructField(field.name, TimestampType()) if field.name in ntz_columns else field
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder ``<table_name>.parquet`` in ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet")


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_table_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the ``schema`` columns of the table in ``folder``, or return an empty DataFrame if it does not exist."""
    empty_df = create_empty_table(spark, schema)
    if not FileSystem(spark, folder).exists(folder):
        return empty_df
    return (
        spark.read.schema(empty_df.schema)
        .parquet(escape_glob_path(folder))
        .select(*empty_df.columns)
    )
