"""The review store: five Parquet tables under one root folder."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.schemas import LANDING, STORE_TABLES


@dataclass(frozen=True)
class Tables:
    """The stored tables of one state of the store."""

    customers: DataFrame
    products: DataFrame
    reviews: DataFrame
    raw_web_feedback: DataFrame
    raw_xml_reviews: DataFrame

    def with_(self, **changes: DataFrame) -> "Tables":
        return replace(self, **changes)


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, cast to its declared schema."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    schema = STORE_TABLES.get(name)
    return _conform(df, schema) if schema is not None else df


def read_store(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_table(spark, root, name) for name in STORE_TABLES})


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landing table of delivered files: (file, received_at, body)."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    return _conform(df, LANDING)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def create_store(spark: SparkSession, root: str) -> list[str]:
    """Create each of the store's tables under `root` that does not exist yet,
    empty and with its declared schema; existing tables and their data are
    left alone.  Returns the names of the tables created."""
    made = []
    for name, schema in STORE_TABLES.items():
        path = os.path.join(root, f"{name}.parquet")
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
            made.append(name)
    return made


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Persist a table as Parquet.  The default mode refuses to overwrite, so a
    run never writes over its own input; give each run a new folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_store(tables: Tables, root: str, mode: str = "errorifexists") -> None:
    for name in STORE_TABLES:
        write_table(getattr(tables, name), os.path.join(root, f"{name}.parquet"), mode)
