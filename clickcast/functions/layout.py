"""Column layouts shared by cleaning, encoding, export and the models."""

from __future__ import annotations

# The raw impression fields, in alphabetical order (the order exports use).
RAW_COLUMNS = (
    "appOrSite",
    "bidFloor",
    "city",
    "exchange",
    "impid",
    "interests",
    "label",
    "media",
    "network",
    "os",
    "publisher",
    "size",
    "timestamp",
    "type",
    "user",
)

# The interest flags that enter the model; the other 13 are computed but left out.
FEATURE_FLAGS = (
    "C1", "C2", "C6", "C7", "C8", "C9", "C12", "C14", "C17", "C18", "C19", "C20", "C22",
)

# The 20 model features, in feature-vector slot order. bidFloor is the band, hour the UTC hour.
FEATURE_COLUMNS = (
    "os", "appOrSite", "bidFloor", "publisher", "hour", "sizeReset", "media",
) + FEATURE_FLAGS

# The cleaned non-flag features, used by drift, unseen-value and frequency reports.
SEGMENT_COLUMNS = FEATURE_COLUMNS[:7]

INDEXED_SUFFIX = "_indexed"


def indexed_name(column: str) -> str:
    return column + INDEXED_SUFFIX


def export_columns(columns, drop=("size",)) -> list[str]:
    """Raw input columns for export: alphabetical, without ``size``."""
    return sorted(c for c in columns if c not in drop)
