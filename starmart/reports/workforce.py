"""Workforce reports: roster, demographics, job titles and tenure."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import (
    calendar_years_between,
    date_literal,
    fill_open_end,
    tenure_years,
)
from starmart.functions.text import is_one_of, text_key
from starmart.operators.grouping import histogram_quantiles, top_row_per_key
from starmart.plans.model import REPORTING_DATE
from starmart.sources.entities import assignments
from starmart.sources.erp import Erp

AGE_BAND_YEARS = 10


def is_active_on(day: Column) -> Column:
    """Check whether a history row is active on ``day``. A null end date is treated as open-ended."""
    return (F.col("start_date") <= day) & (
        F.isnull("end_date") | (F.col("end_date") >= day)
    )


def hr_roster_as_of(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return each employee's latest active assignment as of ``day``, with tenure and age."""
    erp = Erp.at(spark, source)
    as_of_date = date_literal(day)
    active = erp.history.filter(is_active_on(as_of_date)).join(
        erp.departments, "department_id", "left_semi"
    )
    # Bitwise NOT ranks the lowest id highest and, unlike negation, can't overflow.
    order_by = ["start_date", F.bitwise_not("department_id")]
    return (
        top_row_per_key(
            active.select("employee_id", "department_id", "start_date"),
            ["employee_id"],
            order_by,
        )
        .join(erp.employees, "employee_id")
        .join(erp.departments, "department_id")
        .select(
            "employee_id",
            "department_id",
            F.col("name").alias("department_name"),
            "job_title",
            "start_date",
            tenure_years("start_date", as_of_date).alias("years_in_post"),
            calendar_years_between("birth_date", as_of_date).alias("age"),
        )
    )


def hr_age_gender_cube(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Count distinct employees active on ``day`` for every combination of department group, gender and age band.

    ``total_mask`` is a bitmask of the rolled-up dimensions: 4 for group, 2 for gender and 1 for age band.
    """
    erp = Erp.at(spark, source)
    as_of_date = date_literal(day)
    age = calendar_years_between("birth_date", as_of_date)
    active_employees = (
        assignments(erp)
        .filter(is_active_on(as_of_date))
        .join(erp.departments, "department_id")
        .select(
            "employee_id",
            text_key("group_name").alias("group_name"),
            text_key("gender").alias("gender"),
            (age - F.pmod(age, AGE_BAND_YEARS)).cast("int").alias("age_band"),
        )
    )
    dimensions = ["group_name", "gender", "age_band"]
    cube = active_employees.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_mask"),
        F.count_distinct("employee_id").alias("employee_count"),
    )
    return cube.select("total_mask", *dimensions, "employee_count")


def hr_job_title_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return headcount and gender breakdown per normalized job title, labeled with its most frequent spelling."""
    title_counts = (
        Erp.at(spark, source)
        .employees.groupBy("job_title")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(is_one_of("gender", ["F"])).alias("women"),
            F.count_if(is_one_of("gender", ["M"])).alias("men"),
        )
    )
    return title_counts.groupBy(text_key("job_title").alias("title_key")).agg(
        F.min_by("job_title", F.struct(-F.col("employees"), "job_title")).alias(
            "job_title"
        ),
        F.sum("employees").alias("employee_count"),
        F.sum("women").alias("female_count"),
        F.sum("men").alias("male_count"),
        F.sum(F.expr("employees - women - men")).alias("other_count"),
    )


def hr_tenure_by_department(
    spark: SparkSession, source: str, day: date = REPORTING_DATE
) -> DataFrame:
    """Return the mean, exact median and 90th percentile of assignment tenure per department."""
    erp = Erp.at(spark, source)
    valid_assignments = assignments(erp).filter(F.isnotnull("start_date"))
    years = tenure_years("start_date", fill_open_end("end_date", date_literal(day)))
    histogram = valid_assignments.groupBy("department_id", years.alias("years")).agg(
        F.count("*").alias("frequency"),
        F.count_if(F.isnull("end_date")).alias("open_ended"),
    )
    tenure_stats = histogram_quantiles(
        histogram,
        ["department_id"],
        "years",
        {"median_years": 50, "p90_years": 90},
        F.sum("frequency").alias("assignment_count"),
        F.sum("open_ended").alias("open_count"),
        (
            F.sum(F.col("years") * F.col("frequency")).cast("double")
            / F.sum("frequency")
        ).alias("mean_years"),
    )
    headcounts = valid_assignments.groupBy("department_id").agg(
        F.count_distinct("employee_id").alias("employee_count")
    )
    return (
        tenure_stats.join(headcounts, "department_id")
        .join(erp.departments, "department_id")
        .select(
            "department_id",
            F.col("name").alias("department_name"),
            "assignment_count",
            "open_count",
            "employee_count",
            "mean_years",
            "median_years",
            "p90_years",
        )
    )
