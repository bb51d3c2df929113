"""Column-level functions: parsing raw text, bands, rounding and text keys."""

from reelhouse.functions.parse import (
    is_missing,
    parse_decimal,
    parse_int32,
    split_list,
    unreadable,
)
from reelhouse.functions.scalar import (
    bucketize,
    floor_to,
    log_scale,
    normalize_key,
    utc_day,
)

__all__ = [
    "bucketize",
    "floor_to",
    "is_missing",
    "log_scale",
    "normalize_key",
    "parse_decimal",
    "parse_int32",
    "split_list",
    "unreadable",
    "utc_day",
]
