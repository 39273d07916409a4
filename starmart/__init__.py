"""Star-schema warehousing for ERP data on Apache Spark."""

from starmart.sources.erp import Erp
from starmart.warehouse.loads import LoadRefused
from starmart.warehouse.store import Warehouse

__all__ = ["Erp", "LoadRefused", "Warehouse"]
