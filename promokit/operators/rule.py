"""The daily two-SKU promotion rule as a batch plan.

For a customer key and calendar day, take the orders in arrival order. An
order qualifies when this order or an earlier one of the group contains SKU A
and this order or an earlier one contains SKU B. So an order qualifies exactly
when its arrival position is at or after ``greatest(first A, first B)``, the
position at which the pair completed.

The plan therefore never sorts or windows a whole customer-day:

1. aggregate per (customer_key, day) the first arrival position holding A
   and the first holding B; the aggregate combines map-side, so a customer
   with a third of all orders still shuffles one small row per task;
2. join the orders back to the groups that completed the pair and keep the
   rows at or after the completion point.

Spark broadcasts the summary while it is small and otherwise runs a
sort-merge join whose skewed partitions it splits, so no hot key lands in one
task. The orders themselves are never broadcast (see :func:`matching`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promokit.functions import clock
from promokit.operators.orders import ARRIVAL

GROUP = ("customer_key", "day")
EMIT_MODES = ("all", "first")


def position(order: Sequence[str] = ARRIVAL) -> Column:
    """Arrival position as a comparable struct."""
    return F.struct(*[F.col(c) for c in order])


def first_positions(orders: DataFrame, group: Sequence[str] = GROUP, order: Sequence[str] = ARRIVAL,
                    has_a: str = "has_a", has_b: str = "has_b", extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: ``first_a`` / ``first_b``, the first positions holding A / B (null if none)."""
    pos = position(order)
    return orders.groupBy(*group).agg(
        F.min(F.when(F.col(has_a), pos)).alias("first_a"),
        F.min(F.when(F.col(has_b), pos)).alias("first_b"),
        *extra,
    )


def completions(orders: DataFrame, group: Sequence[str] = GROUP, order: Sequence[str] = ARRIVAL,
                has_a: str = "has_a", has_b: str = "has_b") -> DataFrame:
    """Groups that completed the pair, with ``qualify_at``, the completing position."""
    watched = orders.where(F.col(has_a) | F.col(has_b))
    firsts = first_positions(watched, group, order, has_a, has_b)
    return (firsts.where(F.col("first_a").isNotNull() & F.col("first_b").isNotNull())
            .select(*group, F.greatest("first_a", "first_b").alias("qualify_at")))


def matching(orders: DataFrame, summary: DataFrame, when: Column, group: Sequence[str] = GROUP) -> DataFrame:
    """Rows of ``orders`` whose group is in ``summary`` and meets ``when``, a condition on the columns of both.

    The planner takes parsed orders for far smaller than they are, and an inner
    join may then send all of them through the driver. A semi join can only
    broadcast the summary.
    """
    named = summary.withColumnsRenamed({c: f"group_{c}" for c in group})
    return orders.join(named, [*(F.col(c) == F.col(f"group_{c}") for c in group), when], "left_semi")


def qualifying(orders: DataFrame, emit: str = "all", group: Sequence[str] = GROUP,
               order: Sequence[str] = ARRIVAL, has_a: str = "has_a", has_b: str = "has_b",
               watched: DataFrame | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Orders the promotion publishes.

    ``emit='all'``: the completing order and every later order of its group,
    duplicates kept. ``emit='first'``: only the completing order, one copy.
    ``watched`` optionally supplies the orders holding a watched SKU from a
    cheaper plan (see :func:`promokit.operators.orders.rule_input`); by
    default they are taken from ``orders``. ``columns`` names the columns to
    return, so that no others are carried through the plan.
    """
    if emit not in EMIT_MODES:
        raise ValueError(f"emit must be one of {EMIT_MODES}")
    done = completions(orders if watched is None else watched, group, order, has_a, has_b)
    if columns is not None:
        orders = orders.select(*dict.fromkeys([*group, *order, *columns]))
    pos = position(order)
    if emit == "all":
        out = matching(orders, done, pos >= F.col("qualify_at"), group)
    else:
        out = one_per_group(matching(orders, done, pos == F.col("qualify_at"), group), group)
    return out.select(*(dict.fromkeys([*group, *orders.columns]) if columns is None else columns))


def one_per_group(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per group from groups whose rows are identical copies."""
    others = [c for c in rows.columns if c not in group]
    picked = rows.groupBy(*group).agg(F.any_value(F.struct(*others)).alias("_row"))
    return picked.select(*group, "_row.*").select(*rows.columns)


def running_flags(orders: DataFrame, group: Sequence[str] = GROUP, order: Sequence[str] = ARRIVAL,
                  has_a: str = "has_a", has_b: str = "has_b", watched: DataFrame | None = None) -> DataFrame:
    """Every order with ``seen_a`` / ``seen_b``: A / B seen so far in its group (never null).

    ``watched`` optionally supplies the orders holding a watched SKU from a cheaper plan.
    """
    watched = orders.where(F.col(has_a) | F.col(has_b)) if watched is None else watched
    firsts = first_positions(watched, group, order, has_a, has_b)
    joined = orders.join(firsts, list(group), "left")
    pos = position(order)
    return joined.withColumns({
        "seen_a": F.coalesce(pos >= F.col("first_a"), F.lit(False)),
        "seen_b": F.coalesce(pos >= F.col("first_b"), F.lit(False)),
    }).drop("first_a", "first_b")


def group_state(orders: DataFrame, tz: str = "UTC", group: Sequence[str] = GROUP,
                order: Sequence[str] = ARRIVAL, ts: str = "record_ts") -> DataFrame:
    """The rule's state per group that saw a watched SKU.

    ``first_a_ts`` / ``first_b_ts``: time of the first order with A / B;
    ``qualified_ts``: time of the completing order; ``orders``: accepted rows
    of the group; ``expires_at``: the next local midnight, when state ends.
    """
    firsts = first_positions(orders, group, order, extra=[F.count(F.lit(1)).alias("orders")])
    firsts = firsts.where(F.col("first_a").isNotNull() | F.col("first_b").isNotNull())
    done = F.when(F.col("first_a").isNotNull() & F.col("first_b").isNotNull(),
                  F.greatest("first_a", "first_b"))
    return firsts.select(
        *group,
        F.col("first_a")[ts].alias("first_a_ts"),
        F.col("first_b")[ts].alias("first_b_ts"),
        done[ts].alias("qualified_ts"),
        F.col("orders"),
        clock.day_end(F.col("day"), tz).alias("expires_at"),
    )
