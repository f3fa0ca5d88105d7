"""Fetching series ranges from providers' HTTP services on the executors.

Requests are a DataFrame (one row per run and series, with its URL); they are
spread over ``parallelism`` partitions, which caps the concurrent requests,
and each partition calls a *transport* for its rows with ``mapInPandas``.  A
failure (HTTP error, timeout, refused connection) becomes a landed row with
its status or error text, so one failing series never stops the rest.

Requests land in a bounded number of groups, and the landing table is their ledger:
a request found there is not sent again.  A stopped job therefore repeats one
group at most when it is run again.  Groups, and the tasks within them, follow the
source codes, so that a transport meets the requests of one code together.

A transport is a picklable callable ``(url, timeout) -> (status, body)``;
:class:`HttpTransport` performs real GET requests and
:class:`DirectoryTransport` serves bodies that :func:`record` wrote to a folder.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import sys
import urllib.error
import urllib.request
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold import schema
from monthfold.session import new_workspace
from monthfold.sources.tables import read_parquet

TIMEOUT = 15.0
#: Requests that land together at least.
GROUP_SIZE = 20_000
#: Recorded responses that share a file, about.
FILE_SIZE = 8192
#: Groups of one call at most: each costs a few seconds, so their number must not grow with the requests.
MAX_GROUPS = 48

LANDED = schema.struct(
    ("fetch_id", schema.L),
    ("run_id", schema.L),
    ("series_id", schema.S),
    ("source_code", schema.S),
    ("request_start", schema.S),
    ("request_end", schema.S),
    ("requested_at", schema.TS),
    ("landed_at", schema.TS),
    ("http_status", schema.I),
    ("body", schema.S),
    ("error", schema.S),
)


class HttpTransport:
    """GET over HTTP(S); HTTP errors keep their status, other failures have none."""

    def __call__(self, url: str, timeout: float):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTPError: {exc.code}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"


class DirectoryTransport:
    """Serve the recorded responses in a folder that :func:`record` wrote.

    ``.../CODE/format/start/end`` answers with the body recorded for that
    source code and range, or 404.  Only the file of the last code asked for is
    kept, so requests should come sorted by code, as :func:`fetch` gives them.
    """

    def __init__(self, root: str):
        self.root = root[len("file:"):] if root.startswith("file:") else root
        self._files: list[str] | None = None
        self._first: dict[str, str] = {}
        self._kept: tuple[str | None, dict] = (None, {})

    def _first_code(self, name: str) -> str:
        """The smallest source code in a file, which is that of its first line."""
        if name not in self._first:
            with open(os.path.join(self.root, name), encoding="utf-8") as lines:
                line = lines.readline()
            self._first[name] = json.loads(line)["source_code"] if line else ""
        return self._first[name]

    def _recorded(self, code: str) -> dict:
        if self._files is None:
            self._files = sorted(name for name in os.listdir(self.root) if name.startswith("part-"))
        place = bisect_right(self._files, code, key=self._first_code) - 1
        if place < 0:
            return {}
        if self._files[place] != self._kept[0]:
            with open(os.path.join(self.root, self._files[place]), encoding="utf-8") as lines:
                rows = map(json.loads, lines)
                found = {(r["source_code"], r["request_start"], r["request_end"]): r["body"] for r in rows}
            self._kept = (self._files[place], found)
        return self._kept[1]

    def __call__(self, url: str, timeout: float):
        code, _fmt, start, end = url.rstrip("/").split("/")[-4:]
        body = self._recorded(code).get((code, start, end))
        if body is None:
            return 404, None, "HTTPError: 404"
        return 200, body, None


def record(responses: DataFrame, root: str, file_size: int = FILE_SIZE) -> None:
    """Write the latest body of each successful request among landed responses for :class:`DirectoryTransport`.

    Files follow each other in the order of source codes, and a code is never
    divided, so there are few files however many codes there are.
    """
    good = responses.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    latest = good.groupBy("source_code", "request_start", "request_end").agg(
        F.max(F.struct("landed_at", "fetch_id", "body"))["body"].alias("body")
    )
    files = latest.repartitionByRange(1 + responses.count() // file_size, "source_code")
    files.sortWithinPartitions("source_code").write.mode("overwrite").json(root)


def _fetcher(transport, timeout: float):
    def fetch(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                asked = _dt.datetime.now()
                status, body, error = transport(row.url, timeout)
                out.append(
                    {
                        "fetch_id": None,
                        "run_id": row.run_id,
                        "series_id": row.series_id,
                        "source_code": row.source_code,
                        "request_start": row.start_period,
                        "request_end": row.end_period,
                        "requested_at": asked,
                        "landed_at": _dt.datetime.now(),
                        "http_status": status,
                        "body": body,
                        "error": error,
                    }
                )
            frame = pd.DataFrame(out, columns=[f.name for f in LANDED.fields])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    return fetch


def request_id(start: str, end: str) -> Column:
    """The ``fetch_id`` of a request: a hash of its run, series, source code and range."""
    return F.xxhash64("run_id", "series_id", F.concat_ws("/", "source_code", start, end))


def fetch(requests: DataFrame, transport=None, parallelism: int = 8, timeout: float = TIMEOUT) -> DataFrame:
    """One landed row per request, with its :func:`request_id`.

    The result is not deterministic (it calls services and reads the clock),
    so write it once and read the written table; every later action on the
    returned frame would fetch again.
    """
    transport = transport or HttpTransport()
    # Ship this module's code with the tasks, so executors need not have the
    # package installed to run the transports defined here.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    order = ["source_code", "run_id", "series_id"]
    spread = requests.select(*order, "start_period", "end_period", "url").repartitionByRange(parallelism, *order)
    spread = spread.sortWithinPartitions("source_code")
    landed = spread.mapInPandas(_fetcher(transport, timeout), LANDED)
    return landed.withColumn("fetch_id", request_id("request_start", "request_end"))


def land(
    requests: DataFrame,
    out_path: str,
    transport=None,
    parallelism: int = 8,
    timeout: float = TIMEOUT,
    group_size: int = GROUP_SIZE,
) -> None:
    """Fetch the requests that the landing table at ``out_path`` lacks, and append their responses.

    About ``group_size`` requests are appended at a time, or more where that
    would take over :data:`MAX_GROUPS` groups.  Failed requests have landed too;
    to send them again, give them to :func:`fetch`.
    """
    spark = requests.sparkSession
    known = read_parquet(spark, out_path, LANDED).select("fetch_id")
    # Written first, because the groups of one call must not depend on what it lands.
    folder = new_workspace(spark, "requests")
    asked = requests.withColumn("fetch_id", request_id("start_period", "end_period"))
    asked.join(known, "fetch_id", "left_anti").write.parquet(f"{folder}/all")
    pending = spark.read.schema(asked.schema).parquet(f"{folder}/all")
    groups = min(MAX_GROUPS, -(-pending.count() // group_size))
    if groups:
        # A folder for each group, so that no group reads the requests of the others.
        ordered = pending.repartitionByRange(groups, "source_code", "fetch_id").withColumn("_group", F.spark_partition_id())
        ordered.write.partitionBy("_group").parquet(f"{folder}/groups")
    for number in range(groups):
        group = read_parquet(spark, f"{folder}/groups/_group={number}", asked.schema)
        fetch(group, transport, parallelism, timeout).write.mode("append").parquet(out_path)
