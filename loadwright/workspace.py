"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loadwright.sqltext import quote_name, quote_string_literal
from loadwright.storage import qualify_uri

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving partitioning.

    Use this when recomputation could produce different rows, or to truncate a growing lineage.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read them back.

    Unlike `pin`, this does not preserve partitioning, but downstream steps benefit from column
    pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = Workspace(spark, "stored").root
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block.

    Lost partitions are recomputed from the source. If the same plan is already cached, that cache
    is reused and is not unpersisted on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Workspace:
    """Isolated directories and datasets for a single run, under the shared directory."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._name = f"{label}_{uuid.uuid4().hex[:12]}"
        self._datasets: set[str] = set()
        self.root = qualify_uri(
            spark, f"{get_shared_folder(spark)}/loadwright/{self._name}"
        )

    def path(self, name: str) -> str:
        """Return the path of a directory inside the workspace."""
        return f"{self.root}/{name}"

    def dataset(self, name: str = "main") -> str:
        """Return the name of a catalog database in the workspace, creating it on first use."""
        dataset = f"{self._name}_{name}"
        if dataset not in self._datasets:
            location = quote_string_literal(self.path(f"{name}.db"))
            self._spark.sql(
                f"CREATE DATABASE {quote_name(dataset)} LOCATION {location}"
            )
            self._datasets.add(dataset)
        return dataset

    def table(self, name: str, dataset: str = "main") -> str:
        """Return the qualified name for a table in one of the workspace's datasets."""
        return f"{self.dataset(dataset)}.{name}"
