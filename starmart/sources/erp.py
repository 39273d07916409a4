"""The operational tables that feed the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import time_literal

_EMPLOYEE_DDL = (
    "employee_id bigint, national_id_number string, login_id string, job_title string, "
    "birth_date date, gender string, hire_date date"
)
_PRODUCT_DDL = (
    "product_id bigint, product_number string, name string, make_flag boolean"
)

_BUSINESS_COLUMNS = {
    "erp_employee": _EMPLOYEE_DDL,
    "erp_employee_update": f"update_id bigint, {_EMPLOYEE_DDL}",
    "erp_department": "department_id bigint, name string, group_name string",
    "erp_department_history": "employee_id bigint, department_id bigint, start_date date, end_date date",
    "erp_product": _PRODUCT_DDL,
    "erp_product_update": f"update_id bigint, {_PRODUCT_DDL}",
    "erp_person": "person_id bigint, title string, first_name string, middle_name string, last_name string",
    "erp_customer": "customer_id bigint, person_id bigint",
    "erp_territory": "territory_id bigint, name string, country_region_code string, territory_group string",
    "erp_order_header": (
        "sales_order_id bigint, customer_id bigint, territory_id bigint, "
        "order_date date, due_date date, ship_date date"
    ),
    "erp_order_detail": (
        "sales_order_id bigint, product_id bigint, order_qty int, "
        "unit_price decimal(19,4), line_total decimal(25,6)"
    ),
}

# The last column of every table is the time at which the ERP saved the row.
SCHEMAS = {
    name: f"{columns}, modified_date timestamp_ntz"
    for name, columns in _BUSINESS_COLUMNS.items()
}

# Sort order for a record's updates: modification time, then delivery order.
UPDATE_ORDER = ("modified_date", "update_id")

CATALOG_PREFIX = "catalog:"


def _table_property(name: str) -> property:
    return property(lambda erp: erp.table(name), doc=f"The rows of ``{name}``.")


class Erp:
    """Lazy access to ERP tables, loaded by name through ``reader``."""

    employees = _table_property("erp_employee")
    employee_updates = _table_property("erp_employee_update")
    departments = _table_property("erp_department")
    history = _table_property("erp_department_history")
    products = _table_property("erp_product")
    product_updates = _table_property("erp_product_update")
    persons = _table_property("erp_person")
    customers = _table_property("erp_customer")
    territories = _table_property("erp_territory")
    headers = _table_property("erp_order_header")
    lines = _table_property("erp_order_detail")

    def __init__(self, reader: Callable[[str], DataFrame]):
        self._read = reader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Erp:
        """Read tables from ``<source_dir>/<name>.parquet``, each a single file or a directory."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{source_dir}/{name}.parquet"
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Erp:
        """Read tables from a catalog namespace, such as a database attached through Spark's JDBC catalog."""

        def read_table(name: str) -> DataFrame:
            spark.catalog.refreshTable(f"{namespace}.{name}")
            return spark.table(f"{namespace}.{name}").to(
                StructType.fromDDL(SCHEMAS[name])
            )

        return cls(read_table)

    @classmethod
    def at(cls, spark: SparkSession, source: str) -> Erp:
        """Read tables from ``source``, either a directory path or ``catalog:<namespace>``."""
        if source.startswith(CATALOG_PREFIX):
            return cls.from_catalog(spark, source.removeprefix(CATALOG_PREFIX))
        return cls.from_folder(spark, source)

    @classmethod
    def from_inbox(
        cls, spark: SparkSession, path: str, max_files_per_trigger: int = 1000
    ) -> Erp:
        """Read tables as streams of the Parquet files that land in ``<path>/<name>``."""
        options = {"maxFilesPerTrigger": max_files_per_trigger}
        return cls(
            lambda name: spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(f"{path}/{name}")
        )

    def table(self, name: str) -> DataFrame:
        """Return the named table. Its files are listed once, so all loads in a run see the same snapshot."""
        if name not in self._tables:
            self._tables.setdefault(name, self._read(name))
        return self._tables[name]

    def saved_before(self, cutoff: date, *table_names: str) -> Erp:
        """Return an ``Erp`` with the named tables filtered to rows modified before ``cutoff``."""
        before_cutoff = F.col("modified_date") < time_literal(cutoff)
        return Erp(
            lambda name: (
                self.table(name).filter(before_cutoff)
                if name in table_names
                else self.table(name)
            )
        )

    def with_table(self, name: str, df: DataFrame) -> Erp:
        """Return an ``Erp`` with the named table replaced by ``df``."""
        return Erp(
            lambda requested_name: (
                df if requested_name == name else self.table(requested_name)
            )
        )
