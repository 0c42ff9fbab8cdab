"""Readers for trip records, the zone lookup and the meter feed."""

from tripstack.sources.tables import (
    read_bronze,
    read_feed,
    read_trip_files,
    read_trips,
    read_zone_csv,
    read_zones,
    validate_trip_schema,
)

__all__ = [
    "read_bronze",
    "read_feed",
    "read_trip_files",
    "read_trips",
    "read_zone_csv",
    "read_zones",
    "validate_trip_schema",
]
