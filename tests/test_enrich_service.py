"""The live lookup client: encoded keys, repeated calls, timeouts, fallbacks and concurrency."""

import asyncio
import time
from collections import Counter
from urllib.parse import unquote

from driftline.operators.enrich import ERROR_ID
from driftline.operators.lookup import LookupClient, Reply, enrich_with_service


class Service:
    """An in-process stand-in for the ID service; every answer here is made up for the test."""

    def __init__(self):
        self.calls, self.active, self.most_active = Counter(), 0, 0

    async def __call__(self, request):
        self.active += 1
        self.most_active = max(self.most_active, self.active)
        try:
            self.calls[request.path] += 1
            await asyncio.sleep(0.001)
            key = unquote(request.path)
            if key.startswith("reset"):
                raise OSError("connection reset")
            if key.startswith("hangs"):
                await asyncio.sleep(3600)
            if key.startswith("page"):
                return Reply(500, "<html>server error</html>")
            if key.startswith("third") and request.attempt < 3:
                return Reply(503, None)
            return Reply(204, None) if key.startswith("no body") else Reply(200, "" if key.startswith("empty") else f"id of {key}\n")
        finally:
            self.active -= 1


def test_calls_per_key():
    service = Service()
    keys = ["a,b,1", "reset", "page", "no body", "empty", "third time", "n\u00e4me & co,#x/y?,3", "a,b,1", None]
    found = LookupClient(service, max_concurrency=2).look_up(keys)
    assert found == [
        ("id of a,b,1\n", 1), (ERROR_ID, 3), (ERROR_ID, 3), (ERROR_ID, 3), ("", 1), ("id of third time\n", 3),
        ("id of n\u00e4me & co,#x/y?,3\n", 1), ("id of a,b,1\n", 1), (ERROR_ID, 0),
    ]
    assert service.calls["a%2Cb%2C1"] == 2 and service.calls["n%C3%A4me%20%26%20co%2C%23x%2Fy%3F%2C3"] == 1
    assert service.most_active == 2


def test_hanging_calls_end_and_free_their_place():
    service = Service()
    began = time.monotonic()
    found = LookupClient(service, timeout_s=0.2, max_attempts=2, max_concurrency=1).look_up(["hangs", "a", "hangs too"])
    assert found == [(ERROR_ID, 2), ("id of a\n", 1), (ERROR_ID, 2)]
    assert 0.8 <= time.monotonic() - began < 3 and service.active == 0


def test_pause_doubles_between_attempts():
    began = time.monotonic()
    LookupClient(Service(), pause_s=0.1).look_up(["page"] * 20)
    assert 0.3 <= time.monotonic() - began < 1.5


def test_rows_keep_their_columns(spark):
    df = spark.createDataFrame([(k, f"key {k % 3}", "old", k) for k in range(50)], "line_no bigint, line string, UUID string, extra int").repartition(3)
    found = enrich_with_service(df, lambda rows: Service(), transport_cols=("extra",))
    assert found.columns == ["line_no", "line", "UUID", "calls"]
    assert sorted(map(tuple, found.collect())) == [(k, f"key {k % 3}", f"id of key {k % 3}\n", 1) for k in range(50)]
    assert enrich_with_service(df.limit(0), lambda rows: Service()).isEmpty()
