"""Late shipment risk prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, days_between
from starmart.learning.classifier import fit_classifier
from starmart.sources.entities import orders
from starmart.sources.erp import Erp


def late_shipment_risk(
    spark: SparkSession, source: str, cutoff: date = date(2014, 1, 1)
) -> DataFrame:
    """Predict the probability of shipping after the due date for each shipped order placed on or after ``cutoff``.

    The model is trained on earlier orders, using only features available at order time.
    """
    shipped = (
        orders(Erp.at(spark, source), "left")
        .filter("due_date IS NOT NULL AND ship_date IS NOT NULL")
        .withColumns(
            {
                "shipped_late": F.col("ship_date") > F.col("due_date"),
                "month": F.month("order_date"),
                "weekday": F.weekday("order_date"),
                "log_days_until_due": F.log1p(
                    F.greatest(days_between("order_date", "due_date"), F.lit(0))
                ),
                "log_lines": F.log1p("line_count"),
            }
        )
    )
    is_before_cutoff = F.col("order_date") < date_literal(cutoff)
    model = fit_classifier(
        shipped.filter(is_before_cutoff),
        "shipped_late",
        numbers=["log_days_until_due", "log_lines"],
        categories=["territory_id", "month", "weekday"],
    )
    return model.score(shipped.filter(~is_before_cutoff)).select(
        "sales_order_id", "line_count", "shipped_late", "probability"
    )
