"""Standings from streamed team lines: repeats, any split and order, stops and restarts."""

from __future__ import annotations

import random

import pytest

from builders import SCHEDULE_SCHEMA, TEAM_SCHEMA, day, frame, team_row
from courtline.streaming import standings as live


def _lines() -> list[dict]:
    lines = [
        team_row(1, 1, 2, n=0, score=100, opp_score=90), team_row(1, 2, 1, n=0, score=90, opp_score=100),
        team_row(2, 1, 3, n=2, score=80, opp_score=95), team_row(2, 3, 1, n=2, score=95, opp_score=80),
        team_row(3, 2, 3, n=4, score=70, opp_score=70), team_row(3, 3, 2, n=4, score=70, opp_score=70),
        team_row(4, 4, 5, n=5, score=None, opp_score=None),
        team_row(5, 1, 2, n=6), team_row(6, 1, 2, n=6, season_type=3), team_row(7, 1, 700001, n=6),
    ]
    # Game 5 is a cup final. The same line with another score is a line of its own.
    return lines + [team_row(2, 1, 3, n=2, score=81, opp_score=95)]


EXPECTED = [
    (2026, 1, 3, 1, 2, 1 / 3, 261, 280, day(2), 2), (2026, 2, 2, 0, 1, 0.0, 160, 170, day(4), 3),
    (2026, 3, 2, 1, 0, 1.0, 165, 150, day(4), 1), (2026, 4, 1, 0, 0, None, 0, 0, day(5), 4),
]


def _deliver(spark, rows: list[dict], landing: str) -> None:
    frame(spark, rows, TEAM_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing: str, root: str) -> None:
    lines = spark.readStream.schema(TEAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    schedule = frame(spark, [dict(id=5, season=2026, season_type=2, type_id=39)], SCHEDULE_SCHEMA)
    live.follow_standings(spark, lines, schedule, root).awaitTermination()


def test_splits_order_and_restarts_do_not_change_the_standings(spark, out_dir):
    rng = random.Random(1)
    rows = _lines() + _lines()[:4]
    rng.shuffle(rows)
    landing, root = f"{out_dir}/landing", f"{out_dir}/out"
    for start in range(0, len(rows), 8):
        for part in rows[start : start + 8 : 2], rows[start + 1 : start + 8 : 2]:
            _deliver(spark, part, landing)
        _run(spark, landing, root)
    # All lines come once more, long after the first time.
    _deliver(spark, _lines(), landing)
    _run(spark, landing, root)
    assert sorted(map(tuple, live.standings(spark, root).collect())) == EXPECTED


def test_a_batch_that_fails_after_its_write_is_not_counted_twice(spark, out_dir, monkeypatch):
    landing, root, write = f"{out_dir}/landing", f"{out_dir}/out", live.write_totals
    _deliver(spark, _lines()[:5], landing)
    _run(spark, landing, root)
    _deliver(spark, _lines()[5:], landing)

    def stopped(new, batch, root):
        write(new, batch, root)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(live, "write_totals", stopped)
    with pytest.raises(Exception, match="stopped after the write"):
        _run(spark, landing, root)
    monkeypatch.setattr(live, "write_totals", write)
    _run(spark, landing, root)
    assert sorted(map(tuple, live.standings(spark, root).collect())) == EXPECTED
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") != live.ROCKSDB


def test_nothing_delivered_gives_no_standings(spark, out_dir):
    assert live.standings(spark, f"{out_dir}/none").count() == 0
