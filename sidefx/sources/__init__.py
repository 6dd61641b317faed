"""Table schemas, readers and writers."""

from sidefx.sources.schemas import RAW_REPORTS, TABLE_SCHEMAS
from sidefx.sources.tables import ReportTables, read_table

__all__ = ["RAW_REPORTS", "TABLE_SCHEMAS", "ReportTables", "read_table"]
