"""Slowly changing dimensions (SCD Type 1 and Type 2) and late-arriving dimensions."""

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import accepted_rows, rejected_rows
from starmart.operators.grouping import top_row_per_key
from starmart.operators.joins import lookup, anti_join
from starmart.operators.periods import build_scd2_versions
from starmart.plans import model
from starmart.plans.incremental import CUTOVER, replay_loads, split_at_cutover
from starmart.sources.entities import (
    as_initial_updates,
    get_latest_updates,
    get_customers_with_names,
)
from starmart.sources.erp import Erp
from starmart.warehouse.journal import LoadRecord
from starmart.warehouse.loads import insert, merge, upsert_combiner
from starmart.warehouse.screening import validate_rows
from starmart.warehouse.store import Warehouse
from starmart.warehouse.table import LOAD_RUN, Field, Table


@dataclasses.dataclass(frozen=True)
class Scd2Dimension:
    """An SCD Type 2 dimension and the change log it is derived from.

    Records are keyed by ``<entity>_id``. A change to any of the ``attributes`` creates a new version.
    """

    namespace: str
    entity: str
    attributes: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The business key column, which identifies a record across its versions."""
        return f"{self.entity}_id"

    @property
    def table(self) -> Table:
        """The dimension table: one row per record and version, with its validity period."""
        validity_fields = (
            Field("valid_from", "timestamp_ntz"),
            Field("valid_to", "timestamp_ntz"),
        )
        fields = (
            Field(self.key, "bigint"),
            Field("version", "int"),
            *self.attributes,
            *validity_fields,
        )
        return Table(
            self.namespace,
            f"dim_{self.entity}_version",
            fields,
            key=(self.key, "version"),
        )

    @property
    def log(self) -> Table:
        """The change log table: all updates received so far, deduplicated."""
        modified_field = Field("modified_date", "timestamp_ntz", required=True)
        fields = (
            Field("update_id", "bigint"),
            Field(self.key, "bigint", required=True),
            *self.attributes,
            modified_field,
        )
        return Table(
            model.STAGING_SCHEMA_BY_SUBJECT[self.namespace],
            f"stg_{self.entity}_edit",
            fields,
            partition_by=LOAD_RUN,
        )


PRODUCT_VERSIONS = Scd2Dimension(
    model.SALES,
    "product",
    (
        Field("product_number", "string"),
        Field("name", "string"),
        Field("make_flag", "boolean"),
    ),
)
EMPLOYEE_VERSIONS = Scd2Dimension(
    model.HR,
    "employee",
    (
        Field("job_title", "string"),
        Field("birth_date", "date"),
        Field("gender", "string"),
    ),
)
DIM_EMPLOYEE_CURRENT = dataclasses.replace(
    model.DIM_EMPLOYEE,
    name="dim_employee_current",
    fields=(*model.DIM_EMPLOYEE.fields, Field("update_id", "bigint")),
    partition_by=None,
)
DIM_CUSTOMER_COMPLETE = Table(
    model.SALES,
    "dim_customer_complete",
    (
        Field("customer_id", "bigint"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("status", "string"),
    ),
    key=("customer_id",),
)


def upsert_employees(warehouse: Warehouse, updates: DataFrame) -> LoadRecord:
    """Upsert the latest valid update for each employee (SCD Type 1).

    Each stored row keeps its ``update_id``, so batches may be replayed or arrive out of order.
    """
    return merge(
        warehouse,
        DIM_EMPLOYEE_CURRENT,
        updates,
        lambda existing, batch: get_latest_updates(
            existing.unionByName(batch), "employee_id"
        ),
    )


def update_star_employees(warehouse: Warehouse, updates: DataFrame) -> LoadRecord:
    """Like ``upsert_employees``, but on the star schema's own dimension, so its facts and view reflect the updates.

    That table has no ``update_id``, so an incoming update overwrites an existing row with the same ``modified_date``.
    """
    validated = validate_rows(
        warehouse, model.DIM_EMPLOYEE, updates, find_repeats=False
    )
    latest = get_latest_updates(accepted_rows(validated), "employee_id")

    def keep_latest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        return get_latest_updates(
            as_initial_updates(existing).unionByName(
                batch.withColumn("update_id", F.lit(0))
            ),
            "employee_id",
        )

    incoming = (
        rejected_rows(validated)
        .distinct()
        .unionByName(latest, allowMissingColumns=True)
    )
    return merge(warehouse, model.DIM_EMPLOYEE, incoming, keep_latest)


def merge_scd2_versions(
    warehouse: Warehouse, dimension: Scd2Dimension, updates: DataFrame
) -> LoadRecord:
    """Merge a batch of updates into the version history of the affected records.

    A no-op update can still create a version if an older update arrives late, so all updates are
    kept in a change log, from which the affected records' versions are rebuilt.
    """
    key = dimension.key
    update_key = [dimension.key, "update_id"]
    incoming = updates.select(*dimension.log.columns).distinct()
    insert(
        warehouse,
        dimension.log,
        anti_join(incoming, warehouse.read(dimension.log), update_key, update_key),
    )
    logged_updates = lookup(
        warehouse.read(dimension.log), updates.select(key).distinct(), key, "left_semi"
    )
    deduplicated = top_row_per_key(
        logged_updates, [key, "modified_date"], ["update_id"]
    )
    history = build_scd2_versions(
        deduplicated,
        key,
        "modified_date",
        [field.name for field in dimension.attributes],
    )
    return merge(warehouse, dimension.table, history, upsert_combiner(key))


def merge_customers(warehouse: Warehouse, erp: Erp) -> LoadRecord:
    """Ensure every customer with a person record or an order has a row, so that no order is orphaned.

    A customer who orders before their person record exists is stored as a ``placeholder`` with null names
    and becomes ``filled`` when that record arrives; all others are ``complete``.
    """
    named_customers = get_customers_with_names(erp).select(
        "customer_id", "first_name", "last_name", F.lit(True).alias("has_person")
    )
    incoming = named_customers.join(
        erp.headers.select("customer_id").distinct(), "customer_id", "full"
    )
    existing = warehouse.read(DIM_CUSTOMER_COMPLETE).select("customer_id", "status")
    has_person = F.isnotnull("has_person")
    new_status = F.when(
        F.isnull("status"), F.when(has_person, "complete").otherwise("placeholder")
    ).when((F.col("status") == "placeholder") & has_person, "filled")
    changed = (
        incoming.join(existing, "customer_id", "left")
        .withColumn("status", new_status)
        .dropna(subset=["status"])
    )
    return merge(
        warehouse, DIM_CUSTOMER_COMPLETE, changed, upsert_combiner("customer_id")
    )


def dim_employee_upsert(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return each employee's current attributes after upserting the initial extract and two batches of updates."""
    erp = Erp.at(spark, source)
    warehouse = Warehouse.scratch(spark)
    for updates in (
        as_initial_updates(erp.employees),
        *split_at_cutover(erp.employee_updates, cutover),
    ):
        upsert_employees(warehouse, updates)
    return warehouse.read(DIM_EMPLOYEE_CURRENT)


def dim_product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each product, with its validity period."""
    erp = Erp.at(spark, source)
    warehouse = Warehouse.scratch(spark)
    for updates in (as_initial_updates(erp.products), erp.product_updates):
        merge_scd2_versions(warehouse, PRODUCT_VERSIONS, updates)
    return warehouse.read(PRODUCT_VERSIONS.table)


def dim_employee_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each employee, so that assignments can be reported with point-in-time job titles."""
    erp = Erp.at(spark, source)
    warehouse = Warehouse.scratch(spark)
    for updates in (as_initial_updates(erp.employees), erp.employee_updates):
        merge_scd2_versions(warehouse, EMPLOYEE_VERSIONS, updates)
    return warehouse.read(EMPLOYEE_VERSIONS.table)


def dim_customer_placeholders(
    spark: SparkSession, source: str, cutover: date = CUTOVER
) -> DataFrame:
    """Return the customer dimension after two runs, with placeholders for late-arriving person records."""
    erp = Erp.at(spark, source)
    snapshots = [
        erp.saved_before(cutover, "erp_customer", "erp_person", "erp_order_header"),
        erp,
    ]
    return replay_loads(
        Warehouse.scratch(spark), merge_customers, snapshots, DIM_CUSTOMER_COMPLETE
    )
