"""Column expressions used across the library (all Spark built-ins)."""

from tidemark.functions.scalar import (
    epoch_millis,
    hour_dirs,
    is_json,
    label,
    relative_cutoff_ms,
    rewrite_location,
)

__all__ = ["epoch_millis", "hour_dirs", "is_json", "label", "relative_cutoff_ms", "rewrite_location"]
