"""Coursemart: a PySpark data warehouse for student progress in online courses."""

from coursemart.session import get_session
from coursemart.sources.store import TableStore
from coursemart.sources.warehouse import Warehouse, open_warehouse

__all__ = ["TableStore", "Warehouse", "get_session", "open_warehouse"]
