"""Streaming jobs for orders and their corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from loadwright.functions.numbers import is_finite
from loadwright.operators.grouping import get_latest_versions
from loadwright.operators.metrics import TAX_RATE
from loadwright.sources.stores import get_store_brands
from loadwright.streaming.runner import StreamRun
from loadwright.streaming.tables import KeyedTable
from loadwright.streaming.topics import build_json_record
from loadwright.workspace import cached

PUBLISHED_COLUMNS = "order_id bigint, brand string, store_id bigint, order_note string"

# Amounts are summed as decimals, so that retracting one leaves no rounding error. To preserve the
# full precision of any double, amounts are summed by `scale`: each is first divided by a power of
# 1024, which is exact, to lie between 1/1024 and 1024.
_SCALE_STEP = 1024.0
_SCALED_AMOUNT = "decimal(25,21)"
_SCALED_SUM = "decimal(38,21)"
_TOTALS_COLUMNS = (
    "store_id bigint, store_brand string, orders bigint, cost_mean double, total_mean double, "
    f"sums array<struct<scale: int, orders: bigint, scaled_sum: {_SCALED_SUM}>>"
)


def build_order_records(orders: DataFrame) -> DataFrame:
    """Build each order's topic records: a JSON summary keyed by store, and any note unkeyed."""
    note = col("order_note")
    summary = build_json_record(struct("order_id", "brand"), key=col("store_id"))
    records = orders.select(
        inline(array(summary, when(note.isNotNull(), build_json_record(note))))
    )
    return records.filter(col("value_bytes").isNotNull())


def upsert_store_sales(
    orders: DataFrame,
    stores: DataFrame,
    table: str,
    run: StreamRun,
    rate: float = TAX_RATE,
) -> DataFrame:
    """Upsert each store's order count and mean amounts, using the latest version of every order.

    A streaming aggregate cannot retract an older version's contribution. Each batch therefore looks
    up the versions that it replaces in `<table>_orders` and applies the deltas to the totals. It
    reads only what earlier batches saved, so replays are idempotent.
    """
    spark = orders.sparkSession
    orders = orders.select("order_id", "updated_ts", "store_id", "subtotal")
    versions = KeyedTable(spark, f"{table}_orders", orders.schema, ["order_id"])
    totals_schema = StructType.fromDDL(_TOTALS_COLUMNS)
    totals = KeyedTable(
        spark, table, totals_schema, ["store_id"], visible="orders > 0", hidden=["sums"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = get_latest_versions(batch_df, ["order_id"], "updated_ts")
        existing = versions.before(batch_id, incoming).select(
            "order_id", struct("*").alias("old")
        )
        is_newer = col("old").isNull() | (col("updated_ts") > col("old.updated_ts"))
        with cached(
            incoming.join(existing, "order_id", "left").filter(is_newer)
        ) as changes:
            deltas = _compute_store_deltas(changes)
            previous_sums = totals.before(batch_id, deltas).select(
                "store_id", inline("sums")
            )
            totals.save(
                _with_means(
                    _sum_by_store_and_scale(deltas.unionByName(previous_sums)),
                    stores,
                    rate,
                ),
                batch_id,
            )
            versions.save(changes, batch_id)

    run.execute(spark, orders.writeStream.foreachBatch(upsert_batch))
    return totals.read()


def _compute_store_deltas(changes: DataFrame) -> DataFrame:
    """Compute net deltas per store and scale by adding new versions and retracting old ones."""

    def build_delta(store_column: str, amount_column: str, sign: int) -> Column:
        return struct(col(store_column), col(amount_column), lit(sign).alias("sign"))

    deltas = array(
        build_delta("store_id", "subtotal", 1),
        build_delta("old.store_id", "old.subtotal", -1),
    )
    amount, sign = col("subtotal"), col("sign")
    valid_deltas = (
        changes.select(inline(deltas))
        .dropna(subset="store_id")
        .filter(is_finite(amount))
    )
    scale = coalesce(log(_SCALE_STEP, F.abs(amount)).cast("int"), lit(0))
    scaled_amount = (amount * sign / F.pow(_SCALE_STEP, scale)).cast(_SCALED_AMOUNT)
    return _sum_by_store_and_scale(
        valid_deltas.withColumns(
            {"scale": scale, "orders": sign, "scaled_sum": scaled_amount}
        )
    )


def _sum_by_store_and_scale(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("orders", "scaled_sum")]
    return df.groupBy("store_id", "scale").agg(*sums)


def _with_means(sums: DataFrame, stores: DataFrame, rate: float) -> DataFrame:
    totals = sums.groupBy("store_id").agg(
        F.sum("orders").alias("orders"),
        sort_array(collect_list(struct("scale", "orders", "scaled_sum"))).alias("sums"),
    )

    def accumulate_mean(acc: Column, partial_sum: Column) -> Column:
        contribution = try_divide(
            partial_sum["scaled_sum"].cast("double"), col("orders")
        )
        return acc + contribution * F.pow(_SCALE_STEP, partial_sum["scale"])

    mean = aggregate("sums", lit(0.0), accumulate_mean)
    means = totals.withColumns({"cost_mean": mean, "total_mean": mean * rate})
    return means.join(get_store_brands(stores), "store_id", "left")
