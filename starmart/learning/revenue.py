"""Year-ahead revenue forecasts by territory and month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import amount_or_zero
from starmart.reports.territories import monthly_revenue
from starmart.scratch import checkpoint
from starmart.sources.erp import Erp

CELL_KEYS = ["territory_id", "month"]

# Exponential decay factor: each prior year gets this fraction of the following year's weight.
YEARLY_DISCOUNT = 0.5


def territory_revenue_forecast(
    spark: SparkSession, source: str, year: int = 2014
) -> DataFrame:
    """Forecast each territory's monthly revenue for ``year`` from prior years.

    The baseline is the territory's share of the company-wide trend and seasonality. Territory-level
    trend and seasonality are noisy, so they are weighted by how much they improve a backtest on the
    last observed year.
    """
    erp = Erp.at(spark, source)
    grid = erp.territories.selectExpr(
        "territory_id", "explode(sequence(1, 12)) AS month"
    )
    revenue = checkpoint(
        monthly_revenue(erp)
        .join(erp.territories, "territory_id", "left_semi")
        .select(
            "territory_id",
            F.year("order_month").alias("year"),
            F.month("order_month").alias("month"),
            "revenue",
        )
    )

    def get_revenue(target_year: int, alias: str) -> DataFrame:
        return revenue.filter(F.col("year") == target_year).select(
            *CELL_KEYS, F.col("revenue").alias(alias)
        )

    backtest = (
        _build_forecast_components(revenue, grid, year - 1)
        .join(get_revenue(year - 1, "actual"), CELL_KEYS, "left")
        .filter("base > 0")
    )
    trend_weight, season_weight = backtest.agg(
        _optimal_weight("own_trend"), _optimal_weight("own_season")
    ).first()
    forecast = (
        F.col("base")
        + F.col("own_trend") * trend_weight
        + F.col("own_season") * season_weight
    )
    return (
        grid.join(_build_forecast_components(revenue, grid, year), CELL_KEYS, "left")
        .join(get_revenue(year, "actual"), CELL_KEYS, "left")
        .join(get_revenue(year - 1, "prior"), CELL_KEYS, "left")
        .select(
            "territory_id",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("forecast_month"),
            amount_or_zero("actual").alias("actual_revenue"),
            amount_or_zero("prior").alias("prior_year_revenue"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def _build_forecast_components(
    revenue: DataFrame, grid: DataFrame, year: int
) -> DataFrame:
    """Compute the ``base`` forecast and ``own_trend`` and ``own_season`` adjustments from data before ``year``."""
    history = revenue.filter(F.col("year") < year).withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    order_month = F.make_date("year", "month", F.lit(1))
    first, last = (
        day or date(year - 1, 12, 1)
        for day in history.agg(F.min(order_month), F.max(order_month)).first()
    )
    # Each calendar month forms a yearly series over the observed date range. Months without sales count as 0.
    lags_by_month = [
        [
            last.year - y
            for y in range(first.year, last.year + 1)
            if first <= date(y, month, 1) <= last
        ]
        for month in range(1, 13)
    ]
    coefficients = F.lit(
        [_trend_coefficients(lags, last.year - year) for lags in lags_by_month]
    )[F.col("month") - 1]
    lag = last.year - F.col("year")
    discounted = F.col("revenue") * F.pow(YEARLY_DISCOUNT, lag)
    weighted_sums = history.groupBy(CELL_KEYS).agg(
        F.sum(discounted * coefficients[0]).alias("usual"),
        F.sum(discounted * (coefficients[1] + coefficients[2] * lag)).alias("extended"),
    )

    # These windows are cheap: there are only twelve rows per territory here, regardless of order volume.
    def sum_over(col_name: str, *partition_cols: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy(*partition_cols))

    def impute_missing_months(col_name: str) -> Column:
        """Fill unobserved months with the territory's mean when there is less than a year of history."""
        is_observed = F.lit([bool(lags) for lags in lags_by_month])[F.col("month") - 1]
        return F.when(is_observed, F.col(col_name)).otherwise(
            sum_over(col_name, "territory_id") / sum(map(bool, lags_by_month))
        )

    level = sum_over("extended") * F.try_divide(
        sum_over("usual", "territory_id"), sum_over("usual")
    )
    seasonality = F.try_divide(sum_over("usual", "month"), sum_over("usual"))
    territory_seasonality = F.coalesce(
        F.try_divide("usual", sum_over("usual", "territory_id")), seasonality
    )
    return (
        grid.join(weighted_sums, CELL_KEYS, "left")
        .fillna(0.0, ["usual", "extended"])
        .select(
            *CELL_KEYS,
            *[
                impute_missing_months(name).alias(name)
                for name in ("usual", "extended")
            ],
        )
        .select(
            *CELL_KEYS,
            (level * seasonality).alias("base"),
            ((sum_over("extended", "territory_id") - level) * seasonality).alias(
                "own_trend"
            ),
            (level * (territory_seasonality - seasonality)).alias("own_season"),
        )
    )


def _trend_coefficients(lags: list[int], target_lag: int) -> list[float]:
    """Return coefficients ``[m, a, b]`` for already discounted values at the given lags, in years.

    The weighted mean is ``sum(value * m)``. The weighted least-squares trend, extrapolated to
    ``target_lag``, is ``sum(value * (a + b * lag))``.
    """
    total_weight = sum(YEARLY_DISCOUNT**lag for lag in lags) or 1.0
    mean_lag = sum(YEARLY_DISCOUNT**lag * lag for lag in lags) / total_weight
    sum_of_squares = sum(YEARLY_DISCOUNT**lag * (lag - mean_lag) ** 2 for lag in lags)
    slope = (target_lag - mean_lag) / sum_of_squares if len(lags) > 1 else 0.0
    return [1 / total_weight, 1 / total_weight - slope * mean_lag, slope]


def _optimal_weight(component: str) -> Column:
    """Aggregate: regress baseline residuals on ``component`` with weights ``1 / base``; clip the slope to [0, 1]."""
    residual = F.coalesce(F.col("actual").cast("double"), F.lit(0.0)) - F.col("base")
    scaled = F.col(component) / F.col("base")
    slope = F.try_divide(F.sum(residual * scaled), F.sum(F.col(component) * scaled))
    return F.least(F.greatest(slope, F.lit(0.0)), F.lit(1.0))
