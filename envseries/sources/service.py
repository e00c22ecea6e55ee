"""Send planned requests to a data service from Spark tasks and store the replies.

How a call is made is up to a transport, a function that takes the request as a dict and the number of the call, and returns
status and body. ``http_get`` is one; tests and replays hand in others. Loads read the stored replies only.
"""

from __future__ import annotations

import heapq
import json
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envseries.session import ship_package
from envseries.sinks.writers import path_exists

Transport = Callable[[dict, int], tuple[int | None, str | None]]

RETRIES = 5
BACKOFF = 0.2
CALLS_SCHEMA = "request_key string, status int, attempts int, body string, usable boolean"
REPLIES_SCHEMA = "request_key string, status int, attempts int, fetched_at timestamp_ntz, body string, usable boolean"
_ARROW = pa.schema([("request_key", pa.string()), ("status", pa.int32()), ("attempts", pa.int32()), ("body", pa.string()),
                    ("usable", pa.bool_())])


def http_get(request: dict, call: int, timeout: float = 60.0) -> tuple[int, str]:
    """Ask the request's URL for its measures, place and days."""
    query = {name: request[name] for name in ("latitude", "longitude", "start_date", "end_date", "timezone") if request[name] is not None}
    try:
        with urlopen(f"{request['url']}?{urlencode(query | {'hourly': ','.join(request['hourly'])})}", timeout=timeout) as reply:
            return reply.status, reply.read().decode()
    except HTTPError as refused:
        return refused.code, refused.read().decode(errors="replace")


def is_usable(status: int | None, body: str | None) -> bool:
    """Whether a reply succeeded and is a complete JSON list that begins with an object."""
    if status != 200 or body is None:
        return False
    try:
        items = json.loads(body)
    except (ValueError, RecursionError):
        return False
    return isinstance(items, list) and bool(items) and isinstance(items[0], dict)


def call_service(requests: list[dict], transport: Transport, retries: int, backoff: float) -> Iterator[dict]:
    """The last reply to each request, as soon as it is there.

    Anything but status 200 is asked again, up to ``retries`` times, after ``backoff`` seconds, then twice as long, and so on.
    Other requests are sent during these pauses, so a service that is down costs a batch one series of pauses, not
    one for each request. A call that raises a connection error got no answer.
    """
    due = [(0.0, i, 1) for i in range(len(requests))]
    while due:
        at, i, call = heapq.heappop(due)
        time.sleep(max(0.0, at - time.monotonic()))
        try:
            status, body = transport(requests[i], call)
        except (OSError, HTTPException):
            status, body = None, None
        if status == 200 or call > retries:
            yield {"request_key": requests[i]["request_key"], "status": status, "attempts": call, "body": body,
                   "usable": is_usable(status, body)}
        else:
            heapq.heappush(due, (time.monotonic() + backoff * 2 ** (call - 1), i, call + 1))


def fetch_replies(requests: DataFrame, transport: Transport, path: str, run_time: str, retries: int = RETRIES,
                  backoff: float = BACKOFF, parallel_calls: int | None = None) -> DataFrame:
    """Send the requests that have no reply stored at ``path``, add theirs, and return all that are stored.

    ``parallel_calls`` tasks call the service at once (by default one for each core); choose it by what the service allows.
    Replies become readable together when all tasks are done. A task that is lost sends its calls again.
    """
    spark = requests.sparkSession
    ship_package(spark)
    due = requests
    if path_exists(spark, path):
        due = requests.join(spark.read.schema(REPLIES_SCHEMA).parquet(path).select("request_key"), "request_key", "left_anti")
        if due.isEmpty():
            return spark.read.schema(REPLIES_SCHEMA).parquet(path)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reply in call_service(batch.to_pylist(), transport, retries, backoff):
                yield pa.RecordBatch.from_pylist([reply], schema=_ARROW)  # one by one: replies can be large
    calls = due.repartition(parallel_calls or spark.sparkContext.defaultParallelism, "request_key").mapInArrow(send, CALLS_SCHEMA)
    (calls.withColumn("fetched_at", F.lit(run_time).cast("timestamp_ntz")).select("request_key", "status", "attempts", "fetched_at", "body", "usable")
     .write.mode("append").parquet(path))
    return spark.read.schema(REPLIES_SCHEMA).parquet(path)
