"""Column-to-Column functions built from Spark's native expressions."""

from labelwork.functions.hashing import stable_hash, unit_hash

__all__ = [
    "stable_hash", "unit_hash",
    
    
]
