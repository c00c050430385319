"""Column expressions: distances and parsing helpers, all native Spark expressions."""

from aerowx.functions.geo import haversine_km, unit_vector
from aerowx.functions.text import (
    csv_fields, file_name, file_stem, is_blank, signed_decimals, station_id, to_finite_double,
    unquote,
)

__all__ = [
    "haversine_km", "unit_vector", "csv_fields", "file_name", "file_stem", "is_blank",
    "signed_decimals", "station_id", "to_finite_double", "unquote",
]
