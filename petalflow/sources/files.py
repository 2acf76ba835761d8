"""Readers for landed files and relational tables.

Column names from CSV headers are turned into snake case on entry
(``Sepal.Length`` -> ``sepal_length``, the unnamed first column ->
``row_number``), because dotted names break column resolution in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def snake(name: str) -> str:
    return "row_number" if name in ("", "_c0") else name.replace(".", "_").lower()


def read_csv(spark: SparkSession, path: str | list[str], sep: str = ",", infer: bool = True,
             schema: T.StructType | None = None) -> DataFrame:
    """CSV files with a header row; types inferred (or declared), names in snake case.

    ``NA`` and empty cells are read as null.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("escape", '"') \
        .option("nullValue", "NA")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(infer).lower())
    df = reader.csv(path)
    return df.toDF(*[snake(c) for c in df.columns])


def read_csv_raw(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """CSV files with every cell as text and the header as an ordinary row;
    missing cells are empty strings."""
    df = spark.read.option("header", "false").option("sep", sep).option("escape", '"').csv(path)
    return df.na.fill("")


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one JSON array: one row per element.

    Each file is parsed whole by one task (a JSON array cannot be split), so
    parallelism comes from the number of files.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A whole table or a parenthesised query; with ``column`` and bounds the
    read is split into ``partitions`` parallel range queries."""
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
