"""Fetched responses land in groups, and landed requests are not sent again."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark import cloudpickle

from monthfold.sources import http

# Workers can't import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CountingTransport:
    """Answers every request and notes it in a folder; breaks down at one URL while ``broken`` exists."""

    def __init__(self, folder: str, broken: str | None = None):
        self.folder, self.broken = folder, broken

    def __call__(self, url: str, timeout: float):
        if self.broken and url.endswith("/7") and os.path.exists(self.broken):
            raise RuntimeError("the task was lost")
        with open(os.path.join(self.folder, url.rpartition("/")[2]), "a") as calls:
            calls.write("x")
        return (404, None, "HTTPError: 404") if url.endswith("/3") else (200, f"body of {url}", None)


def test_a_stopped_job_goes_on_where_it_stopped(spark, tmp_path):
    calls, broken, landing = tmp_path / "calls", tmp_path / "broken", str(tmp_path / "landing")
    calls.mkdir()
    broken.touch()
    rows = [(1, f"s{i}", "C", "2024-1", "2024-2", f"x/{i}") for i in range(12)]
    requests = spark.createDataFrame(
        rows, "run_id long, series_id string, source_code string, start_period string, end_period string, url string"
    )
    transport = CountingTransport(str(calls), str(broken))
    with pytest.raises(Exception, match="the task was lost"):
        http.land(requests, landing, transport, parallelism=1, group_size=3)
    before = {row.series_id for row in spark.read.schema(http.LANDED).parquet(landing).collect()} if os.path.exists(landing) else set()
    assert "s7" not in before
    broken.unlink()
    http.land(requests, landing, transport, parallelism=1, group_size=3)
    landed = spark.read.schema(http.LANDED).parquet(landing).collect()
    assert sorted(row.series_id for row in landed) == sorted(f"s{i}" for i in range(12))
    assert {row.series_id: (row.http_status, row.body) for row in landed}["s3"] == (404, None)
    assert all((calls / series[1:]).read_text() == "x" for series in before)
    sent = sum(len(f.read_text()) for f in calls.iterdir())
    http.land(requests, landing, transport, parallelism=1, group_size=3)
    assert sum(len(f.read_text()) for f in calls.iterdir()) == sent


class CodeLog:
    """Answers every request and appends its source code to a file."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, url: str, timeout: float):
        with open(self.path, "a") as log:
            log.write(url.split("/")[0])
        return 200, "", None


def test_requests_of_a_source_code_follow_each_other(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(http, "MAX_GROUPS", 5)
    rows = [(1, f"s{i}", "ABCD"[i % 4], "2024-1", "2024-2", f"{'ABCD'[i % 4]}/{i}") for i in range(40)]
    requests = spark.createDataFrame(
        rows, "run_id long, series_id string, source_code string, start_period string, end_period string, url string"
    )
    http.land(requests, str(tmp_path / "landing"), CodeLog(str(tmp_path / "codes")), parallelism=1, group_size=2)
    assert (tmp_path / "codes").read_text() == "A" * 10 + "B" * 10 + "C" * 10 + "D" * 10


def test_recorded_responses_of_many_codes_share_files(spark, tmp_path):
    root = str(tmp_path / "recorded")
    # Made-up responses: three for each code, the last of which failed.
    rows = [
        (3 * i + n, f"C{i:03}", "2024-1", "2024-2", f"2026-01-0{n + 1} 00:00:00", 500 if n == 2 else 200, f"{i}.{n}")
        for i in range(200) for n in range(3)
    ]
    columns = "fetch_id long, source_code string, request_start string, request_end string, landed_at string, http_status int, body string"
    http.record(spark.createDataFrame(rows, columns), root, file_size=100)
    assert 2 <= len([name for name in os.listdir(root) if name.startswith("part-")]) <= 7
    transport = http.DirectoryTransport(root)
    for i in (*range(200), 5, 199, 0):
        assert transport(f"x/C{i:03}/json/2024-1/2024-2", 1) == (200, f"{i}.1", None)
    for url in ("x/C005/json/2024-1/2024-3", "x/A/json/2024-1/2024-2", "x/C0055/json/2024-1/2024-2", "x/D/json/2024-1/2024-2"):
        assert transport(url, 1) == (404, None, "HTTPError: 404")
