"""Output tables, stored as plain partitioned directories that any tool can read."""

from pingrid.sinks.table import Batch, Layout, Table
from pingrid.sinks.warehouse import Warehouse

__all__ = ["Batch", "Layout", "Table", "Warehouse"]
