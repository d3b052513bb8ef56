"""Running balances, such as backlog or portfolio size, computed from inflows and outflows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, lit


def compute_running_totals(
    changes: DataFrame, key: Sequence[str], metric_cols: Sequence[str], num_steps: int
) -> DataFrame:
    """Return each metric's running total at every ``step`` from a key's first change onwards.

    ``step`` is a day or month index from 0 to ``num_steps - 1``. Earlier changes are clamped to
    step 0 and later ones are dropped, so each window partition has at most ``num_steps`` rows.
    """
    net_changes = (
        changes.filter(col("step") < num_steps)
        .groupBy(*key, greatest("step", lit(0)).alias("step"))
        .agg(*(F.sum(metric).alias(metric) for metric in metric_cols))
    )
    step_window = Window.partitionBy(*key).orderBy("step")
    totals = net_changes.withColumns(
        {metric: F.sum(metric).over(step_window) for metric in metric_cols}
        | {"next_change": lead("step", 1, num_steps).over(step_window)}
    )
    return totals.selectExpr(
        *key, "explode(sequence(step, next_change - 1)) AS step", *metric_cols
    )
