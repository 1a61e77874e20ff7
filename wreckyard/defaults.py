"""Domain parameters of the tracked corporation and its standard reports.

Every operator takes these as arguments; the values here are what the scheduled
jobs pass when nothing else is given.
"""

from __future__ import annotations

import datetime as dt

# Name of the tracked (home) corporation, as it appears in the corporations table.
HOME_CORPORATION = "Quiet Meridian Salvage"

# Ships of the two loss leaderboards: the main one and the deployable one.
LEADERBOARD_SHIP = "Veyra"
BEACON_SHIP = "Mobile Salvage Beacon"

# Ship type (group) of the type-based leaderboard variant, matched case-insensitively.
LEADERBOARD_SHIP_TYPE = "Strike Cruiser"

# Report date of the leaderboards and the month of the monthly report.
AS_OF = dt.date(2025, 4, 25)
REPORT_YEAR, REPORT_MONTH = 2025, 1

# Leaderboard sizes and window lengths.
TOP_PLAYERS = 10
TREND_PLAYERS = 5
RECENT_DAYS = 30
TREND_MONTHS = 12
TOP_SHIP_TYPES = 20
TOP_PILOTS = 10

# A longer pause between kills in one system ends an engagement.
BATTLE_PAUSE_MINUTES = 60

# The rescan ingest reads at most this many pages per run and corporation.
MAX_FEED_PAGES = 10

# Floor of the historical bulk load.
HISTORICAL_FLOOR = dt.datetime(2025, 1, 1)

# Retention date of the cascade delete.
RETENTION_DATE = dt.datetime(2024, 2, 1)

# Name given to anything whose lookup fails.
UNKNOWN = "Unknown"

# Warehouse name length limits.
MAX_NAME_LENGTH = 100
MAX_HASH_LENGTH = 64
