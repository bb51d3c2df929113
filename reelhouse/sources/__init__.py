"""Reading raw dumps and storing the layered warehouse tables."""

from reelhouse.sources.raw import RAW_TABLES, read_delimited, read_raw, with_provenance
from reelhouse.sources.warehouse import Warehouse, scratch_root

__all__ = ["RAW_TABLES", "Warehouse", "read_delimited", "read_raw", "scratch_root", "with_provenance"]
