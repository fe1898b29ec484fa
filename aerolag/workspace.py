"""The base path under which a deployment's jobs store their tables, models and checkpoints."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from aerolag.session import get_shared_dir


@dataclass(frozen=True)
class Workspace:
    """A deployment's storage location. Jobs that share a workspace can read each other's outputs.

    ``base_path`` may be on any Hadoop-compatible file system. ``namespace`` and ``table_format``
    apply to catalog tables.
    """

    spark: SparkSession
    base_path: str
    namespace: str = "aerolag"
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared directory."""
        name = f"aerolag_{uuid.uuid4().hex}"
        return cls(spark, f"{get_shared_dir(spark).rstrip('/')}/{name}", namespace=name)

    def path(self, *parts: str) -> str:
        return "/".join([self.base_path.rstrip("/"), *parts])
