"""Detection of duplicate employee records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import text_key
from starmart.operators.graphs import connected_components, build_shared_key_edges
from starmart.operators.joins import lookup
from starmart.sources.erp import Erp

IDENTIFIERS = ("national_id_number", "login_id")


def employee_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee record with the id (lowest employee id) and size of its identity cluster.

    Records are clustered if they are linked, directly or transitively, by a shared national id or
    login. Blank identifiers are ignored.
    """
    employees = Erp.at(spark, source).employees
    identifiers = (
        employees.select(
            "employee_id", *[text_key(name).alias(name) for name in IDENTIFIERS]
        )
        .unpivot("employee_id", list(IDENTIFIERS), "kind", "identifier")
        .filter("identifier <> ''")
    )
    edges = build_shared_key_edges(identifiers, "employee_id", ["kind", "identifier"])
    duplicates = connected_components(edges).toDF("employee_id", "cluster_id")
    cluster_sizes = duplicates.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = employees.join(duplicates, "employee_id", "left").select(
        "employee_id", F.coalesce("cluster_id", "employee_id").alias("cluster_id")
    )
    return lookup(clustered, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})
