"""Typed readers of landed inputs and stored warehouse tables."""

from wreckyard.sources.catalog import latest_catalog, read_catalog, read_catalog_json
from wreckyard.sources.details import dedupe_details, explode_attackers, flatten_details, read_details_json
from wreckyard.sources.feed import read_feed, read_feed_json
from wreckyard.sources.landing import Landing, open_landing, read_landing_json
from wreckyard.sources.roster import (
    read_roster,
    read_roster_text,
    roster_aliases,
    roster_conflicts,
    roster_entries,
)
from wreckyard.sources.tables import TableSet

__all__ = [
    "Landing",
    "TableSet",
    "dedupe_details",
    "explode_attackers",
    "flatten_details",
    "latest_catalog",
    "open_landing",
    "read_catalog",
    "read_catalog_json",
    "read_details_json",
    "read_feed",
    "read_feed_json",
    "read_landing_json",
    "read_roster",
    "read_roster_text",
    "roster_aliases",
    "roster_conflicts",
    "roster_entries",
]
