"""Table partitioning and clustering.

Every partitioning scheme maps a row to a string key, stored in the table's single partition column.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, trunc, when, xxhash64

PARTITION_KEY = "partition_key"
NULL_PARTITION = "null"
OUT_OF_RANGE_PARTITION = "outside"

TIME_UNITS = ("day", "month", "year")


@dataclass(frozen=True)
class Partitioning:
    """One partition per distinct column value. Subclasses derive their key from that value."""

    kind: ClassVar[str] = "value"
    column: str

    def key(self, value: Column) -> Column:
        """Return the partition key for a non-null value.

        Empty strings map to the null partition because a directory name cannot be empty.
        """
        text = value.cast("string")
        return when(text == "", NULL_PARTITION).otherwise(text)

    def may_hold(self, low: Column, high: Column) -> Column:
        """Return a partition pruning predicate for values from `low` to `high`, inclusive."""
        return (low != high) | (col(PARTITION_KEY) == self.key(low))


@dataclass(frozen=True)
class TimePartitioning(Partitioning):
    """One partition per UTC day, month or year, keyed by the first day of the period."""

    kind: ClassVar[str] = "time"
    unit: str = "day"

    def __post_init__(self) -> None:
        if self.unit not in TIME_UNITS:
            raise ValueError(f"the unit must be one of {TIME_UNITS}")

    def key(self, value: Column) -> Column:
        day = value.cast("date")
        return (day if self.unit == "day" else trunc(day, self.unit)).cast("string")

    def may_hold(self, low: Column, high: Column) -> Column:
        return col(PARTITION_KEY).between(self.key(low), self.key(high))


@dataclass(frozen=True)
class RangePartitioning(Partitioning):
    """Equal-width ranges from `start` (inclusive) to `end` (exclusive), keyed by lower bound.

    Out-of-range values go to the `outside` partition.
    """

    kind: ClassVar[str] = "range"
    start: int
    end: int
    interval: int

    def __post_init__(self) -> None:
        if self.interval <= 0 or self.start >= self.end:
            raise ValueError(
                "ranges need a positive interval and a start below the end"
            )

    def key(self, value: Column) -> Column:
        number = value.cast("bigint")
        range_start = number - pmod(number - self.start, lit(self.interval))
        in_range = (number >= self.start) & (number < self.end)
        return when(in_range, range_start.cast("string")).otherwise(
            OUT_OF_RANGE_PARTITION
        )

    def may_hold(self, low: Column, high: Column) -> Column:
        range_start = col(PARTITION_KEY).try_cast("bigint")
        overlaps = (
            (range_start <= high)
            & (range_start + self.interval > low)
            & (low < self.end)
        )
        exceeds_bounds = (low < self.start) | (high >= self.end)
        return overlaps | (
            exceeds_bounds & (col(PARTITION_KEY) == OUT_OF_RANGE_PARTITION)
        )


@dataclass(frozen=True)
class HashPartitioning(Partitioning):
    """A fixed number of hash buckets, so a small update rewrites only part of the table."""

    kind: ClassVar[str] = "hash"
    buckets: int

    def __post_init__(self) -> None:
        if self.buckets <= 0:
            raise ValueError("there must be at least one bucket")

    def key(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.buckets)).cast("string")


_SCHEMES = {
    scheme.kind: scheme
    for scheme in (Partitioning, TimePartitioning, RangePartitioning, HashPartitioning)
}


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and the clustering column used to sort and split each load's files."""

    partitioning: Partitioning | None = None
    cluster_by: str | None = None

    def columns(self) -> set[str]:
        """Return the names of the partitioning and clustering columns."""
        return {self.partitioning and self.partitioning.column, self.cluster_by} - {
            None
        }

    def to_json(self) -> str:
        """Serialize the layout for storage in the table properties."""
        scheme = self.partitioning
        partition_spec = scheme and {"kind": scheme.kind, **dataclasses.asdict(scheme)}
        return json.dumps(
            {"partitioning": partition_spec, "cluster_by": self.cluster_by}
        )

    @classmethod
    def from_json(cls, text: str) -> Layout:
        """Deserialize a layout produced by `to_json`."""
        layout_spec = json.loads(text)
        partition_spec = layout_spec["partitioning"]
        return cls(
            partition_spec and _SCHEMES[partition_spec.pop("kind")](**partition_spec),
            layout_spec["cluster_by"],
        )


UNPARTITIONED = Layout()
