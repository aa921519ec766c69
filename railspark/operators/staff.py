"""The employee-to-manager tree.

Chains are resolved by pointer doubling: every employee keeps the ancestor
it has reached and the steps taken, and each round jumps to its ancestor's
ancestor, so ``log2(employees) + 1`` rounds settle every chain. Each round is
one equi-join on the ancestor key; lineage is cut by checkpointing every
round. Chains still open after the last round run into a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import scratch_dir


def manager_chains(employees: DataFrame) -> DataFrame:
    """``employee_id, depth, top_manager_id, status`` for every employees row.

    ``ok``: the chain reaches an employee without a manager (depth = steps,
    0 for such an employee). ``broken``: a manager id on the chain is not an
    employee. ``cycle``: the chain revisits an employee. Depth and top
    manager are NULL unless ``ok``.
    """
    scratch_dir(employees.sparkSession)
    emp = employees.select(F.col("id").alias("employee_id"), "manager_id")
    known = emp.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known")).dropDuplicates(["manager_id"])
    start = emp.join(known, "manager_id", "left").select(
        "employee_id",
        F.when(F.col("manager_id").isNull(), F.col("employee_id"))
        .otherwise(F.col("manager_id"))
        .alias("anc"),
        F.when(F.col("manager_id").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(F.col("manager_id").isNull(), F.lit("ok"))
        .when(F.col("_known").isNull(), F.lit("broken"))
        .alias("term"),
    )
    rows = max(employees.count(), 1)
    rounds = int(math.ceil(math.log2(rows))) + 2
    state = start.checkpoint(eager=True)
    for _ in range(rounds):
        step = state.select(
            F.col("employee_id").alias("anc"),
            F.col("anc").alias("_anc2"),
            F.col("dist").alias("_dist2"),
            F.col("term").alias("_term2"),
        )
        open_rows = state.filter(F.col("term").isNull()).join(step, "anc", "left")
        advanced = open_rows.select(
            "employee_id",
            F.coalesce("_anc2", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("_dist2", F.lit(0))).alias("dist"),
            F.col("_term2").alias("term"),
        )
        state = state.filter(F.col("term").isNotNull()).unionByName(advanced).checkpoint(eager=True)
        if state.filter(F.col("term").isNull()).limit(1).count() == 0:
            break
    status = F.coalesce(F.col("term"), F.lit("cycle"))
    ok = status == "ok"
    return state.select(
        "employee_id",
        F.when(ok, F.col("dist")).cast("int").alias("depth"),
        F.when(ok, F.col("anc")).cast("bigint").alias("top_manager_id"),
        status.alias("status"),
    )
