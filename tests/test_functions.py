"""Check rounding and calendar expressions against exact Python arithmetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from policylake.functions.insurance import loss_ratio
from policylake.functions.rounding import divide_half_up
from policylake.functions.utc import month_offset, utc_date, utc_quarter
from policylake.periods import Period, month_start
from tests.support.tables import at


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))


def test_loss_ratio_matches_python_float_rounding(spark):
    rng = random.Random(3)
    near_ties = [
        ((2 * n + 1) * k, 20_000 * k) for n in range(-50, 5000) for k in (1, 7)
    ]
    random_pairs = [
        (rng.randrange(10**7), rng.randrange(1, 10**6)) for _ in range(5000)
    ]
    edge_cases = [
        (5, 0),
        (5, -1),
        (999_999, 10_000),
        (1_999_999, 20_000),
        (2**63 - 1, 1),
        (-100, 1),
    ]
    df = create_pairs_df(spark, near_ties + random_pairs + edge_cases)
    for approved, claimed, ratio in df.select("*", loss_ratio(df.a, df.b)).collect():
        expected = Decimal(f"{approved / claimed:.4f}") if claimed > 0 else 0
        assert ratio == (expected if abs(expected) < 100 else None), (approved, claimed)


@pytest.mark.parametrize("scale", [0, 2])
def test_divide_half_up_rounds_once_with_ties_away_from_zero(spark, scale):
    pairs = [(a, b) for a in range(-25, 26) for b in (0, 2, 8, 200)]
    pairs += [(10_000, 20_001), (10**15, 2 * 10**15 + 1), (2**59 + 1, 2)]
    df = create_pairs_df(spark, pairs)
    for a, b, result in df.select("*", divide_half_up(df.a, df.b, 20, scale)).collect():
        with localcontext(prec=60, rounding=ROUND_HALF_UP):
            assert result == (round(Decimal(a) / b, scale) if b else None), (a, b)


def test_calendar_functions_use_utc_and_support_pre_epoch_dates(spark):
    timestamps = [
        at("1969-12-31T23:59:59.999999"),
        at("2024-03-31T23:59:59"),
        at("2024-04-01"),
    ]
    events_df = spark.createDataFrame(pa.table({"event_timestamp": timestamps}))
    result_df = events_df.orderBy(col("event_timestamp")).select(
        utc_date(), utc_quarter(), month_offset(date(2024, 1, 20))
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (date(1969, 12, 31), date(1969, 10, 1), -649),
        (date(2024, 3, 31), date(2024, 1, 1), 2),
        (date(2024, 4, 1), date(2024, 4, 1), 3),
    ]


def test_period_arithmetic_and_validation():
    period = Period(date(2023, 12, 31), date(2024, 3, 1))
    assert (period.days, period.months, period.last_day) == (61, 3, date(2024, 2, 29))
    assert month_start(date(2024, 1, 31), -13) == date(2022, 12, 1)
    with pytest.raises(ValueError, match="must end after"):
        Period(period.end, period.end)
