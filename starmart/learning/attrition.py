"""Employee attrition forecasts by department."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.learning.classifier import fit_classifier
from starmart.reports.mobility import staff_at_year_start
from starmart.scratch import checkpoint
from starmart.sources.erp import Erp

# Cap tenure and age, as higher values are too sparse to model as separate categories.
LONG_SERVICE_YEARS = 9
MAX_AGE = 65
AGE_STEP = 5


def department_exit_forecast(
    spark: SparkSession, source: str, year: int = 2014
) -> DataFrame:
    """Forecast how many of each department's employees as of 1 January will have left it a year later.

    Each employee's exit probability is predicted from department, tenure in the role and age, using
    a model trained on prior years.
    """
    year_window = Window.partitionBy("employee_id", "department_id").orderBy("year")
    age = F.col("year") - F.year("birth_date")
    staff = checkpoint(
        staff_at_year_start(Erp.at(spark, source), year + 1).select(
            "department_id",
            "year",
            F.least(F.col("year") - F.year("since"), F.lit(LONG_SERVICE_YEARS)).alias(
                "years_in_post"
            ),
            F.when(age > 0, F.floor(F.least(age, F.lit(MAX_AGE)) / AGE_STEP)).alias(
                "age_group"
            ),
            (~F.lead("year").over(year_window).eqNullSafe(F.col("year") + 1)).alias(
                "exits"
            ),
        )
    )
    train_df = staff.filter(F.col("year") < year)
    scoring_df = staff.filter(F.col("year") == year)
    model = fit_classifier(
        train_df, "exits", categories=["department_id", "years_in_post", "age_group"]
    )
    scored = model.score(scoring_df)
    return scored.groupBy("department_id").agg(
        F.count("*").alias("opening_count"),
        F.count_if("exits").alias("actual_exits"),
        F.sum("probability").alias("expected_exits"),
    )
