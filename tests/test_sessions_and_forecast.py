"""Visit sessions, batch and streaming, and the forecast of lost interest."""

from __future__ import annotations

import random

import pytest

from comparisons import spark_rows
from linkstats.plans import forecast
from linkstats.sources.tables import ACCESS_LOG_SCHEMA


def accesses(spark, rows):
    """Made-up accesses ``(visitor, page, time)``."""
    return spark.createDataFrame([(str(i), who, page, "1", time) for i, (who, page, time) in enumerate(rows)], ACCESS_LOG_SCHEMA)


EARLY = [(1, 10, 0), (1, 11, 1800), (1, 10, 5000), (2, 10, None), (3, 10, -7), (3, 11, 1801), (1, 10, 1800)]
LATE = [(1, 12, 3400), (3, 10, 0)]


def habits(seed: int) -> list[tuple[int, int, int | None]]:
    """Visitors who come at their own pace, a third of them only up to some time."""
    rng = random.Random(seed)
    rows = [(7, 1, None), (8, 1, 700_000)]
    for who in range(100, 700):
        time, pace = rng.randrange(200_000), rng.choice([10_000, 40_000, 150_000])
        end = rng.randrange(200_000, 1_000_000) if who % 3 == 0 else 1_000_000
        while time < end:
            rows.append((who, 1, time))
            time += int(rng.expovariate(1 / pace)) + 1
    return rows


def test_a_forecast_learns_nothing_from_later_accesses(spark, tmp_path):
    rows, path = habits(1), str(tmp_path / "forecast")
    found = {row.by_who: row for row in forecast.lost_interest_forecast(accesses(spark, rows), folder=path).collect()}
    timed = [row for row in rows if row[2] is not None]
    assert found.keys() == {who for who, _, time in timed if time <= forecast.CUT}
    assert all(row.lost == all(time <= forecast.CUT for who, _, time in timed if who == x) for x, row in found.items())
    assert all(0 <= row.score <= 1 for row in found.values())
    quality = spark.read.parquet(f"{path}/quality").first()
    pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in found.values() if a.lost for b in found.values() if not b.lost]
    assert abs(quality.score - sum(pairs) / len(pairs)) < 1e-9 and quality.score > quality.idle_time > 0.5
    past = forecast.lost_interest_forecast(accesses(spark, [row for row in timed if row[2] <= forecast.CUT]))
    assert all(abs(row.score - found[row.by_who].score) < 1e-9 for row in past.collect())


def test_forecasts_from_little_or_nothing(spark):
    assert forecast.lost_interest_forecast(accesses(spark, [])).count() == 0
    assert spark_rows(forecast.lost_interest_forecast(accesses(spark, [(1, 2, 500_000)]))) == [(1, 0.5, True)]
    assert [row.lost for row in forecast.lost_interest_forecast(accesses(spark, [(1, 2, -5)])).collect()] == [True]
