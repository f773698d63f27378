"""Fetching many URLs across the cluster, one row per URL whatever happens.

URLs are dealt to tasks in groups. Each task fetches a few of them at a time and
hands on their bodies one by one; until then, large ones wait in temporary files.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from http.client import HTTPException
from tempfile import SpooledTemporaryFile
from urllib.error import HTTPError
from urllib.request import HTTPDefaultErrorHandler, HTTPErrorProcessor, HTTPHandler, HTTPRedirectHandler, HTTPSHandler, OpenerDirector

import pyarrow as pa
from pyspark.sql import DataFrame

from measure_lake.sinks.files import schema_ddl

CHUNK = 1 << 16
#: Bodies up to this size are kept in memory.
SMALL_BODY = 1 << 20


def web_opener() -> OpenerDirector:
    """Opens http and https URLs only, so a list of URLs can't name files of the machine that fetches it."""
    opener = OpenerDirector()
    for handler in (HTTPHandler, HTTPSHandler, HTTPRedirectHandler, HTTPErrorProcessor, HTTPDefaultErrorHandler):
        opener.add_handler(handler())
    return opener


def _read(response, deadline: float) -> SpooledTemporaryFile | None:
    """The whole body; None if there is none, TimeoutError if it takes too long."""
    body = SpooledTemporaryFile(max_size=SMALL_BODY)
    try:
        while part := response.read(CHUNK):
            body.write(part)
            if time.monotonic() > deadline:
                raise TimeoutError("time limit reached within the body")
    except BaseException:
        body.close()
        raise
    return body if body.tell() or response.headers.get("Content-Length") else None


def _take(body: SpooledTemporaryFile | None) -> bytes | None:
    if body is None:
        return None
    with closing(body):
        body.seek(0)
        return body.read()


def fetch(opener: OpenerDirector, url: str | None, time_limit: float) -> tuple[int | None, SpooledTemporaryFile | None, str | None]:
    """(status, body, error) of one URL. An error status keeps its body; a failure without answer has no status."""
    deadline = time.monotonic() + time_limit
    try:
        try:
            response = opener.open(url or "", timeout=time_limit)
        except HTTPError as answer:
            response = answer
        if response is None:
            return None, None, f"no way to open {url}"
        with response:
            return response.status, _read(response, deadline), None
    except (OSError, ValueError, HTTPException) as failure:
        return None, None, f"{type(failure).__name__}: {failure}"


def fetch_urls(
    urls: DataFrame,
    time_limit: float = 60.0,
    groups: int = 64,
    at_once: int = 8,
    make_opener: Callable[[], OpenerDirector] = web_opener,
) -> DataFrame:
    """Fetch the column ``url`` of every row; adds ``http_status, body, body_bytes, error``.

    Each fetch may take ``time_limit`` seconds to answer, and then again to be
    read. A URL that fails or takes too long has a NULL status and its
    ``error``, and stops no other. ``body`` is UTF-8 text, with U+FFFD for bytes
    that aren't; ``body_bytes`` counts the bytes received. Both are NULL where
    the answer has no body. ``groups`` is the number of tasks, each of which
    fetches ``at_once`` URLs at a time.
    """
    schema, carried = schema_ddl(urls), urls.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = make_opener()
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                for at in range(0, len(batch), at_once):
                    part = batch.slice(at, at_once)
                    answers = list(pool.map(lambda url: fetch(opener, url, time_limit), part["url"].to_pylist()))
                    for i, (status, kept, error) in enumerate(answers):
                        body = _take(kept)
                        text, size = (None, None) if body is None else (body.decode("utf-8", "replace"), len(body))
                        columns = [pa.array([status], pa.int32()), pa.array([text], pa.string()), pa.array([size], pa.int64()), pa.array([error], pa.string())]
                        yield pa.RecordBatch.from_arrays([*part.slice(i, 1).columns, *columns], [*carried, "http_status", "body", "body_bytes", "error"])

    return urls.repartition(groups).mapInArrow(run, f"{schema}, http_status int, body string, body_bytes long, error string")
