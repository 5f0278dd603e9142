"""Named links to the checked tables and their declared schemas."""

from tablewarden.sources.links import Link, scan_linked, scan_table, stream_linked, warehouse_link
from tablewarden.sources.schemas import DECLARED, WIDTHS

__all__ = ["DECLARED", "WIDTHS", "Link", "scan_linked", "scan_table", "stream_linked", "warehouse_link"]
