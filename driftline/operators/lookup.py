"""A client that asks an ID service about each row, from the executors.

A row's key is percent-encoded into the path of a request. A call that does
not end within its timeout is cancelled, and a failed one is repeated up to
a number of attempts. An attempt succeeds with a status of 200 to 299 and a
body, which is kept exactly as sent, empty text included. Rows whose
attempts all fail get ``ERROR``, as do rows with a null key, for which no
call is made.

Calls run concurrently within a task, but never more than ``max_concurrency``
at once. Spark may repeat a task, so the service can see a call again.
"""

from __future__ import annotations

import asyncio
from collections.abc import Awaitable, Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.operators.enrich import ERROR_ID


class Request(NamedTuple):
    path: str
    attempt: int


class Reply(NamedTuple):
    status_code: int
    body: str | None


# Sends one request; raises if no response comes. It must await what it waits for, so that it can be cancelled.
Transport = Callable[[Request], Awaitable[Reply]]


class LookupClient:
    """Asks the service behind ``transport``, at most ``max_attempts`` times a key and ``timeout_s`` seconds a call.

    Before the second attempt it waits ``pause_s``, and before each later one twice as long as before.
    """

    def __init__(self, transport: Transport, timeout_s: float = 10.0, max_attempts: int = 3, max_concurrency: int = 64, pause_s: float = 0.0) -> None:
        self.transport, self.timeout_s, self.max_attempts, self.pause_s = transport, timeout_s, max_attempts, pause_s
        self.max_concurrency = max_concurrency

    async def _attempt(self, request: Request, free: asyncio.Semaphore) -> str | None:
        async with free:
            try:
                reply = await asyncio.wait_for(self.transport(request), self.timeout_s)
            except Exception:
                # Whatever went wrong with the call, the service gave no ID.
                return None
        return reply.body if 200 <= reply.status_code <= 299 else None

    async def _look_up(self, key: str | None, free: asyncio.Semaphore) -> tuple[str, int]:
        if key is None:
            return ERROR_ID, 0
        path = quote(key, safe="")
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1 and self.pause_s:
                await asyncio.sleep(self.pause_s * 2 ** (attempt - 2))
            body = await self._attempt(Request(path, attempt), free)
            if body is not None:
                return body, attempt
        return ERROR_ID, self.max_attempts

    def look_up(self, keys: Iterable[str | None]) -> list[tuple[str, int]]:
        """For each key the ID, or ``ERROR``, and how many calls it took. Equal keys are each asked about."""

        async def run() -> list[tuple[str, int]]:
            free = asyncio.Semaphore(self.max_concurrency)
            return await asyncio.gather(*(self._look_up(k, free) for k in keys))

        return asyncio.run(run())


def enrich_with_service(
    df: DataFrame,
    transport_for: Callable[[pd.DataFrame], Transport],
    key_col: str = "line",
    out_col: str = "UUID",
    calls_col: str = "calls",
    transport_cols: tuple[str, ...] = (),
    **client: float,
) -> DataFrame:
    """Ask the service about each row's whole key and add its ID and the number of calls made.

    ``transport_for`` makes the transport for a batch of rows, inside the task;
    ``transport_cols`` are columns that only it needs, which are then dropped. ``client`` are settings of
    ``LookupClient``. Columns that ``out_col`` and ``calls_col`` name are replaced.
    """
    given = df.drop(out_col, calls_col)
    kept = given.drop(*transport_cols)
    columns = kept.columns
    schema = T.StructType([*kept.schema.fields, T.StructField(out_col, T.StringType()), T.StructField(calls_col, T.IntegerType())])

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = LookupClient(transport_for(batch), **client).look_up(batch[key_col])
            yield batch[columns].assign(**{out_col: [uuid for uuid, _ in found], calls_col: [calls for _, calls in found]})

    return given.mapInPandas(ask, schema)


RECORDED = "recorded"


def with_recording(df: DataFrame, recording: DataFrame, key_col: str = "line", max_attempts: int = 3) -> DataFrame:
    """Deal a recording of the service to the rows that will ask for it, as column ``recorded``.

    ``recording`` has ``request_key, attempt, status_code, body, elapsed_ms``. Each row gets the answers to its own
    key, so a task holds those of its rows alone.
    """
    answer = F.struct("attempt", "status_code", "body", "elapsed_ms")
    own = recording.where(F.col("attempt") <= max_attempts).groupBy("request_key").agg(F.collect_set(answer).alias(RECORDED))
    return df.join(own, df[key_col] == own["request_key"], "left").drop("request_key")


def replay(rows: pd.DataFrame, key_col: str = "line", timeout_s: float = 10.0) -> Transport:
    """A transport that answers from the rows' recording, as the service did, but without the waiting.

    A reply that took ``timeout_s`` or longer, or was never recorded, does not come.
    """
    answers = {(key, a["attempt"]): a for key, own in zip(rows[key_col], rows[RECORDED]) if own is not None for a in own}

    async def send(request: Request) -> Reply:
        answer = answers.get((unquote(request.path), request.attempt))
        if answer is None or answer["elapsed_ms"] >= 1000 * timeout_s:
            raise TimeoutError(request.path)
        return Reply(answer["status_code"], answer["body"])

    return send
