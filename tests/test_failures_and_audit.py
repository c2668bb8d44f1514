"""What a run leaves behind when it breaks off, and the audit's own seasons."""

import datetime as dt

import pytest
from courtline.sources.audit import listed_seasons
from courtline.sources.scans import RawTables


LISTING = [dict(path=f"in/{kind}_2026.parquet", modification_time=dt.datetime(2026, 1, 1), length=50_000)
           for kind in ("player_box", "team_box", "schedule", "player_core")]


def test_the_audit_takes_seasons_from_exact_names_only(spark):
    listing = spark.createDataFrame(
        [("in/player_box_2024.parquet",), ("schedule_2025.parquet",), ("in/team_box_2026_copy.parquet",), ("in/Team_box_2023.parquet",)],
        "path string",
    )
    assert {row.season for row in listed_seasons(listing).collect()} == {2024, 2025}
