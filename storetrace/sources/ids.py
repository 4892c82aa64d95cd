"""Loading the ID sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ids(spark: SparkSession, source: DataFrame | str, fmt: str = "parquet") -> DataFrame:
    """Load an ID sheet with every column read as text, rejecting input without ``bundle_id``.

    ``source`` is a DataFrame or a path; CSV and JSON are read without type
    inference so an ID like ``12.0`` or ``00123`` stays exactly as written.
    """
    if isinstance(source, DataFrame):
        df = source
    elif isinstance(source, str):
        reader = spark.read
        if fmt == "csv":
            df = reader.option("header", True).option("inferSchema", False) \
                .option("multiLine", True).option("escape", '"').csv(source)
        elif fmt == "json":
            df = reader.option("primitivesAsString", True).json(source)
        elif fmt == "parquet":
            df = reader.parquet(source)
        else:
            raise ValueError(f"unsupported ID sheet format {fmt!r}")
    else:
        raise ValueError("read_ids expects a DataFrame or a path")
    if "bundle_id" not in df.columns:
        raise ValueError("ID input has no 'bundle_id' column")
    return df.withColumn("bundle_id", df["bundle_id"].cast("string"))
