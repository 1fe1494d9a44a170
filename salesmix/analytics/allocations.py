"""Capped and whole-unit allocation of a group's PPC orders to its SKUs.

Both methods order the SKUs within a group without shuffling the whole group to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from salesmix.functions.numbers import snap_to_zero
from salesmix.operators.attribution import attach_ppc_totals
from salesmix.operators.sharing import mark_for_exchange_reuse
from salesmix.operators.skew import (
    attach_group_totals,
    compute_group_totals,
    with_running_totals,
)
from salesmix.schemas import GROUP_KEY, MONTH_KEY

_PPC_TO_ALLOCATE = "greatest(coalesce(ppc_total, 0), 0)"


def capped_ppc_allocation(allocation_basis: DataFrame) -> DataFrame:
    """Allocate by smoothed portion, capping each SKU at its net units and redistributing the excess.

    Each SKU gets min(cap, factor * weight), where the per-group factor exhausts the group's total.
    SKUs are sorted by cap / weight, descending. Assuming that only the SKUs after a given one are
    capped yields a candidate factor. Every candidate is a lower bound and one of them is exact, so
    the factor is their maximum and no iteration is needed.
    """
    weighted = allocation_basis.selectExpr(
        *GROUP_KEY,
        "sku",
        "net_qty",
        f"{_PPC_TO_ALLOCATE} AS target",
        "if(smoothed_portion > 0, greatest(net_qty, 0), 0) AS cap",
        "greatest(smoothed_portion, 0) AS weight",
    ).selectExpr("*", "coalesce(try_divide(cap, weight), 0) AS headroom")
    sort_order = [desc("headroom"), asc("sku")]
    ranked = mark_for_exchange_reuse(
        with_running_totals(weighted, GROUP_KEY, sort_order, ["cap", "weight"])
    )
    max_factor = expr(
        "max(try_divide(target - (total_cap - running_cap), running_weight)) AS factor"
    )
    allocation_sql = (
        "if(target = 0, 0, least(cap, greatest(coalesce(factor, 0), 0) * weight))"
    )
    return (
        attach_group_totals(
            ranked,
            compute_group_totals(ranked, GROUP_KEY, "sku", max_factor),
            GROUP_KEY,
            "sku",
        )
        .selectExpr(*MONTH_KEY, "net_qty", f"{allocation_sql} AS ppc_qty")
        .withColumn("organic_qty", snap_to_zero(expr("net_qty - ppc_qty")))
    )


def whole_unit_ppc_allocation(net_sales: DataFrame, ppc_totals: DataFrame) -> DataFrame:
    """Allocate whole units that sum to the group's total, using the largest remainder method.

    Net units are scaled by 10^9 to integers so that remainders compare exactly.
    Ties are broken by ascending SKU.
    """
    scaled_qty_sql = "CAST(CAST(net_qty AS decimal(27, 9)) * 1000000000 AS decimal(27))"
    weighted = net_sales.selectExpr(
        *GROUP_KEY,
        "sku",
        "net_qty",
        f"if(net_qty > 0, greatest({scaled_qty_sql}, 1), 0) AS weight",
    )
    group_weight = expr("greatest(sum(weight), 1) AS group_weight")
    group_totals = compute_group_totals(weighted, GROUP_KEY, "sku", group_weight)
    numerator_sql = f"{_PPC_TO_ALLOCATE} * weight"
    quotas = attach_group_totals(
        weighted, attach_ppc_totals(group_totals, ppc_totals), GROUP_KEY, "sku"
    ).selectExpr(
        *GROUP_KEY,
        "sku",
        "net_qty",
        f"{_PPC_TO_ALLOCATE} AS target",
        f"{numerator_sql} DIV group_weight AS units",
        f"{numerator_sql} % group_weight AS remainder",
    )
    ranked = with_running_totals(
        quotas, GROUP_KEY, [desc("remainder"), asc("sku")], ["units"]
    )
    extra_unit_sql = "if(remainder > 0 AND place <= target - total_units, 1, 0)"
    return ranked.selectExpr(
        *MONTH_KEY, "net_qty", f"units + {extra_unit_sql} AS ppc_orders"
    ).selectExpr("*", "net_qty - ppc_orders AS organic_qty")
