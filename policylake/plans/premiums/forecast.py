"""Monthly premium collection forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, greatest, lit

from policylake import codes
from policylake.functions.insurance import is_event_type
from policylake.functions.utc import month_offset
from policylake.periods import LAST_TWO_YEARS, Period, month_start
from policylake.sources.dataset import Dataset


def forecast_collections(
    premiums: DataFrame,
    observation_period: Period = LAST_TWO_YEARS,
    months_ahead: int = 6,
) -> DataFrame:
    """Forecast monthly payment counts and amounts per payment method using linear regression.

    Forecasts are floored at zero. The month index is centred on the period midpoint, so months
    without payments add nothing to either least-squares sum and do not need to be zero-filled.
    """
    num_months = observation_period.months
    if num_months < 2:
        raise ValueError("a trend needs at least two months")
    midpoint = (num_months - 1) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12
    monthly_totals = (
        premiums.filter(is_event_type(codes.PREMIUM_PAID) & observation_period.holds())
        .groupBy(
            "payment_method", month_offset(observation_period.start).alias("month")
        )
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    metric_columns = ("payments", "amount")
    centred_month = col("month") - midpoint
    coefficients = monthly_totals.groupBy("payment_method").agg(
        *((F.sum(name) / num_months).alias(f"mean_{name}") for name in metric_columns),
        *(
            (F.sum(centred_month * col(name)) / sum_of_squares).alias(f"slope_{name}")
            for name in metric_columns
        ),
    )
    future_month = explode(lit(list(range(num_months, num_months + months_ahead))))

    def forecast(name: str) -> Column:
        prediction = col(f"mean_{name}") + col(f"slope_{name}") * centred_month
        return greatest(prediction, lit(0.0)).alias(f"forecast_{name}")

    return coefficients.withColumn("month", future_month).select(
        "payment_method",
        add_months(lit(month_start(observation_period.start)), col("month")).alias(
            "forecast_month"
        ),
        *map(forecast, metric_columns),
    )


def run_collection_forecast(
    spark: SparkSession, data_dir: str, period: Period = LAST_TWO_YEARS
) -> DataFrame:
    """Forecast the next six months of premium collections per payment method."""
    return forecast_collections(Dataset(spark, data_dir).premiums(), period)
