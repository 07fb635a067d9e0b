"""Files that tasks write or read themselves, in the same places as Spark's.

Spark reads and writes through Hadoop's file systems; tasks that handle whole
files use ``pyarrow.fs``. :class:`ObjectStore` holds the settings of an object
store once and gives them to both, and :func:`qualified` resolves a path
without a scheme as Spark's own sinks do.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

_S3 = ("s3", "s3a", "s3n")


@dataclass(frozen=True)
class ObjectStore:
    """Where an S3-compatible store answers, and the keys to it. Fields left
    out keep the defaults of the client libraries."""

    endpoint: str | None = None
    access_key: str | None = None
    secret_key: str | None = None
    path_style: bool = False
    region: str | None = None

    def spark_options(self) -> dict[str, str]:
        """Session settings for Spark's ``s3a://`` paths."""
        values = {"endpoint": self.endpoint, "access.key": self.access_key, "secret.key": self.secret_key,
                  "endpoint.region": self.region, "path.style.access": "true" if self.path_style else None}
        return {f"spark.hadoop.fs.s3a.{k}": v for k, v in values.items() if v}

    def arrow_options(self) -> dict[str, object]:
        """Arguments of ``pyarrow.fs.S3FileSystem``."""
        scheme, _, host = (self.endpoint or "").rpartition("://")
        values = {"endpoint_override": host, "scheme": scheme, "access_key": self.access_key,
                  "secret_key": self.secret_key, "region": self.region}
        return {k: v for k, v in values.items() if v} | {"force_virtual_addressing": not self.path_style and bool(host)}

    @classmethod
    def of_session(cls, spark: SparkSession) -> ObjectStore:
        """The settings that the session's own ``s3a://`` paths use."""
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        endpoint, access, secret, style, region = (
            conf.get(f"fs.s3a.{name}") or None
            for name in ("endpoint", "access.key", "secret.key", "path.style.access", "endpoint.region"))
        return cls(endpoint, access, secret, style == "true", region)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark would write it to."""
    if urlsplit(path).scheme:
        return path
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where)
    return full.toString()


def filesystem(path: str, store: ObjectStore | None = None) -> tuple[pafs.FileSystem, str]:
    """The file system of a path with a scheme (or of a local one without) and
    the path inside it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parts.path if parts.scheme else path
    if parts.scheme in _S3:
        return pafs.S3FileSystem(**(store or ObjectStore()).arrow_options()), f"{parts.netloc}{parts.path}"
    return pafs.FileSystem.from_uri(path)
