"""Check skew-aware operators against Spark's built-in window functions and joins."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, row_number

from policylake.operators import ordered
from policylake.operators.percentiles import compute_distribution, percentile
from policylake.operators.skew import HotKeys, salted_join
from tests.support.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 'hot' and another third are null."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "timestamp_micros(pmod(hash(id), 900)) AS time",
        "id",
        "IF(id % 400 < 10, id, NULL) AS rare",
    )


def test_only_hot_keys_are_split_into_small_slices(skewed):
    hot_keys = HotKeys.of(skewed, ["key"], ["time", "id"])
    slice_sizes = Counter(
        collect_sorted_rows(
            skewed.select("key", hot_keys.slice_number().alias("slice"))
        )
    )
    assert max(slice_sizes.values()) < ROW_COUNT / 12
    assert {key for key, slice_number in slice_sizes if slice_number >= 0} == {
        "hot",
        None,
    }


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys.of(
        spark.range(ROW_COUNT).selectExpr("id % 1000 AS key"), ["key"]
    )


def test_window_measures_match_builtin_window_functions(skewed):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "number": (ordered.running_count(), row_number().over(ordered_window)),
        "total": (ordered.running_sum(col("id")), F.sum("id").over(ordered_window)),
        "earlier": (
            ordered.previous_non_null(col("rare")),
            last("rare", True).over(preceding_window),
        ),
        "later": (ordered.next_value(col("id")), lead("id").over(ordered_window)),
        "least": (
            ordered.aggregate_over_key(F.min, col("rare")),
            F.min("rare").over(key_window),
        ),
    }
    measures = {name: measure for name, (measure, _) in cases.items()}
    expected_df = skewed.withColumns(
        {name: builtin_expr for name, (_, builtin_expr) in cases.items()}
    )
    assert collect_sorted_rows(
        ordered.with_window_measures(skewed, ["key"], ["time", "id"], **measures)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_builtin_join(spark, skewed, how):
    right_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('7', 3), (NULL, 4) AS other(key, value)"
    )
    joined_df = salted_join(skewed, right_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    "types", [("bigint", "int"), ("int", "bigint"), ("string", "int")]
)
def test_salted_join_preserves_rows_when_join_key_types_differ(spark, types):
    left_df = spark.range(30_000).selectExpr(
        f"{types[0]}(IF(id % 4 = 0, '2', '01')) AS key", "id"
    )
    right_df = spark.range(3).selectExpr(f"{types[1]}(id) AS key")
    joined_df = salted_join(left_df, right_df, ["key"])
    assert (
        joined_df.count() == 30_000
        and joined_df.dtypes == left_df.join(right_df, "key").dtypes
    )


def test_percentiles_are_exact(skewed):
    values_df = skewed.selectExpr("key", "pmod(hash(id), 700) - 350 AS value")
    result_df = (
        compute_distribution(values_df, ["key"], "value")
        .groupBy("key")
        .agg(percentile("value", 95))
    )
    values_by_key = {}
    for key, value in values_df.collect():
        values_by_key.setdefault(key, []).append(value)
    expected = {
        key: sorted(v)[-(-len(v) * 95 // 100) - 1] for key, v in values_by_key.items()
    }
    assert dict(collect_sorted_rows(result_df)) == expected
