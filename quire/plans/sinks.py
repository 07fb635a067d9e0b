"""Sinks: Parquet datasets (whole, partitioned, partition-replacing), header
CSV landings and a JDBC serving table.

Partitioned writes first ``rebalance`` on the partition columns: AQE then
sizes the shuffle so each calendar partition gets few, large files, and it
splits a skewed partition (a busy month) across several tasks instead of one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# CSV options that make text survive a round trip: quotes are doubled (not
# backslash-escaped), outer white space is kept, and quoted line breaks are
# read back inside their field.
CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
            "multiLine": "true", "mode": "FAILFAST"}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` whole."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; every other
    partition of the dataset keeps its files (dynamic partition overwrite)."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_static_partition(df: DataFrame, path: str, schema: StructType,
                             spec: dict[str, object]) -> None:
    """Replace exactly the partition ``spec`` (e.g. year=2024, month=3) of a
    partitioned Parquet dataset with the rows of ``df``, which may be none,
    leaving every other partition untouched.

    Runs ``INSERT OVERWRITE ... PARTITION (...)`` through a temporary
    external table over the dataset, so Spark itself clears the partition.
    """
    spark = df.sparkSession
    parts = list(spec)
    data_cols = [f for f in schema.fields if f.name not in parts]
    table = f"quire_tmp_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'")
    try:
        view = f"{table}_src"
        df.select(*[f.name for f in data_cols]).createOrReplaceTempView(view)
        spec_sql = ", ".join(f"{k}={v!r}" if isinstance(v, str) else f"{k}={v}"
                             for k, v in spec.items())
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec_sql}) "
                  f"SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the header CSV landing at ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a header CSV landing with a declared schema (no inference pass)."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line and types inferred from all values."""
    return spark.read.options(**CSV_READ, inferSchema="true").csv(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset path exists (checked through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_optional_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or None when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


@dataclass
class JdbcTable:
    """A table in a serving database reached over JDBC (for example
    PostgreSQL), replaced whole by each publish. ``url`` and ``properties``
    are those of the target database; ``partitions`` bounds the number of
    concurrent connections."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    partitions: int = 8
    batch_size: int = 10000

    def replace(self, df: DataFrame) -> None:
        props = dict(self.properties)
        props.setdefault("batchsize", str(self.batch_size))
        props.setdefault("numPartitions", str(self.partitions))
        df.write.jdbc(self.url, self.table, mode="overwrite", properties=props)

    def read(self, spark: SparkSession, column: str | None = None,
             lower: int | None = None, upper: int | None = None) -> DataFrame:
        """The whole table. With a numeric ``column`` and the bounds of its
        values, ``partitions`` tasks each read a range of it; without, one task
        reads everything."""
        if column is None:
            return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))
        return spark.read.jdbc(self.url, self.table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=self.partitions, properties=dict(self.properties))


@dataclass
class CatalogTable:
    """A table in the Spark catalog, stored as Parquet at ``path`` and
    replaced whole by each publish; readers query it by name."""

    name: str
    path: str

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").format("parquet").option("path", self.path) \
            .saveAsTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


ServingTable = JdbcTable | CatalogTable
