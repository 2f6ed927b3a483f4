"""Fetching through a transport; the API documents here are made up for the test."""

import json
import urllib.request
from datetime import date, datetime, timezone

import pytest

from gridlens.config import FetchConfig

YEAR, DAY = 1704063600000, 86_400_000  # 2024-01-01, local midnight in Berlin
DOCUMENTS = {
    "chart_data/2101/DE/index_day.json": {"timestamps": [YEAR - 800 * DAY, YEAR]},
    f"chart_data/2101/DE/2101_DE_day_{YEAR}.json": {"series": [[YEAR, 1.5], [YEAR + DAY, None], [YEAR + 2 * DAY, 3]]},
}


def answer(path):
    return (200, json.dumps(DOCUMENTS[path])) if path in DOCUMENTS else (404, None)


def test_a_run_fetches_yesterday_by_default():
    fc = FetchConfig.yesterday(datetime(2024, 3, 1, 12, tzinfo=timezone.utc))
    assert fc.start == fc.end == date(2024, 2, 29)
    assert abs(FetchConfig.yesterday().run_at - datetime.now(timezone.utc)).total_seconds() < 60
