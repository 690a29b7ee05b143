"""Every state that an order has had across export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.staging import STG_ORDERS_COLUMNS, select_exprs


def order_history(raw_orders: DataFrame) -> DataFrame:
    """The successive states of each order, with the time from and to which each was current.

    A state is what an export file says about an order, as staged; of files that landed at the same
    time the one with the greatest name counts.  Files that repeat the state before add nothing,
    and a return to an earlier state is a new one.  ``valid_to`` is NULL for the latest state.

    Copies are reduced by a partial aggregation first, so the windows see one row for each order and
    arrival.
    """
    rest = [c for c in raw_orders.columns if c not in ("order_id", "ingested_at", "source_file")]
    arrivals = raw_orders.groupBy("order_id", "ingested_at").agg(F.max(F.struct("source_file", *rest)).alias("row"))
    states = arrivals.select("order_id", "ingested_at", "row.*").selectExpr(*select_exprs(STG_ORDERS_COLUMNS), "ingested_at AS valid_from")
    in_time = Window.partitionBy("order_id").orderBy("valid_from")
    state = F.struct(*[name for name, _ in STG_ORDERS_COLUMNS])
    changes = states.withColumn("before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("before"))).drop("before")
    return changes.withColumn("valid_to", F.lead("valid_from").over(in_time))
