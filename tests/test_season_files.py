"""Landing files whose layouts differ, whose names mislead, or which are too small."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtline.sources.season_files import load_season_files


def _files(folder: str) -> None:
    layouts = {
        "player_box": {"season": 0, "athlete_id": 7.0, "points": 3.0, "extra": "x"}, "team_box": {"season": 0, "team_id": 1},
        "schedule": {"season": 0, "id": 5, "type_id": 1}, "player_core": {"season": 0, "athlete_id": 7},
    }
    for kind, row in layouts.items():
        (Path(folder) / kind).mkdir(parents=True)
        for season in (2024, 2025, 2026):
            row = {**row, "season": season}
            if season == 2025 and kind == "player_box":
                row["athlete_id"] = 7
            if season == 2025 and kind == "schedule":
                row["game_id"] = row.pop("id")
            if season != 2026 or kind != "team_box":
                pq.write_table(pa.Table.from_pylist([row, row]), f"{folder}/{kind}/{kind}_{season}.parquet")
    (Path(folder) / "team_box/team_box_2026.parquet").write_bytes(b"cut short")
    (Path(folder) / "team_box/team_box_2025.parquet.tmp").write_bytes(b"part of a download")


def test_only_complete_seasons_load_into_the_declared_columns(spark, out_dir):
    _files(f"{out_dir}/landing")
    loaded = load_season_files(spark, f"{out_dir}/landing", min_bytes=100)
    report = {(r.season, r.kind): r for r in loaded.report.collect()}
    assert len(report) == 12
    assert {key: (r.status, r.loaded, r.rows, r.athletes) for key, r in report.items() if key[1] in ("player_box", "team_box")} == {
        (2024, "player_box"): ("ok", True, 2, 1), (2024, "team_box"): ("ok", True, 2, None),
        (2025, "player_box"): ("ok", True, 2, 1), (2025, "team_box"): ("ok", True, 2, None),
        (2026, "player_box"): ("ok", False, 0, 0), (2026, "team_box"): ("too_small", False, 0, None),
    }
    assert report[2024, "schedule"].absent_columns == report[2025, "schedule"].absent_columns == ["notes_headline"]
    assert sorted(tuple(r) for r in loaded.tables["schedule"].collect()) == [(2024, 5, 1, None)] * 2 + [(2025, 5, 1, None)] * 2
    assert {(r.season, r.athlete_id, r.points) for r in loaded.tables["player_box"].collect()} == {(2024, 7, 3.0), (2025, 7, 3.0)}


def test_an_incomplete_season_alone_gives_empty_tables(spark, out_dir):
    _files(f"{out_dir}/landing")
    loaded = load_season_files(spark, f"{out_dir}/landing", seasons=[2026, 2030], min_bytes=100)
    assert loaded.report.count() == 8 and loaded.tables["player_box"].count() == 0
    assert loaded.raw_tables().team_box.count() == 0
