"""Fetching URLs and loading folders of export files. Responses and files are made up for the tests."""

from __future__ import annotations

import io
import json
import time
from email.message import Message
from urllib.request import BaseHandler, OpenerDirector
from urllib.response import addinfourl

from measure_lake.sources.export_files import empty_files
from measure_lake.sources.urls import fetch_urls, web_opener
from measure_lake.streaming import export_files as F


class SlowBody(io.BytesIO):
    def read(self, size=-1):
        time.sleep(0.3)
        return super().read(1)


class Answers(BaseHandler):
    """Answers ``made-up:<case>`` URLs without a server."""

    def unknown_open(self, request):
        case = request.full_url.partition(":")[2]
        if case == "timeout":
            raise TimeoutError("no answer")
        body = {"text": "é\n".encode(), "failure": b"<html>", "bytes": b"\xffa", "slow": b"abcdef"}.get(case, b"")
        headers = Message()
        if case != "nothing":
            headers["Content-Length"] = str(len(body))
        return addinfourl((SlowBody if case == "slow" else io.BytesIO)(body), headers, request.full_url, 503 if case == "failure" else 200)


def answering() -> OpenerDirector:
    opener = OpenerDirector()
    opener.add_handler(Answers())
    return opener


def test_every_url_gives_a_row(spark):
    cases = ["text", "failure", "timeout", "empty", "nothing", "bytes", "slow"]
    urls = spark.createDataFrame([(i, f"made-up:{c}") for i, c in enumerate(cases)] + [(7, None)], "export_id long, url string")
    found = {r["export_id"]: (r["http_status"], r["body"], r["body_bytes"]) for r in fetch_urls(urls, time_limit=0.5, groups=3, at_once=2, make_opener=answering).collect()}
    assert found == {0: (200, "é\n", 3), 1: (503, "<html>", 6), 2: (None, None, None), 3: (200, "", 0), 4: (200, None, None), 5: (200, "�a", 2), 6: (None, None, None), 7: (None, None, None)}


def test_local_files_are_not_fetched(spark, tmp_path):
    (tmp_path / "secret").write_text("x")
    urls = spark.createDataFrame([(f"file://{tmp_path}/secret",)], "url string")
    row = fetch_urls(urls, make_opener=web_opener).first()
    assert (row["http_status"], row["body"]) == (None, None) and row["error"]


def body(value: str, indent: int | None = None) -> str:
    row = [None] * 8 + ["83", "Days", "Counts", "", "48", "Texas", "1", "A", "2001", value, "", "Days", "", "1"]
    return json.dumps({"data": [row, row[1:]]}, indent=indent)


FILES = {
    "20240102T000000000001Z-1.json": body("1", indent=1),
    "20240102T000000000002Z-2.json": body("2"),
    "20240103T000000000000Z-3.json": "<html>",
    "20240104T000000000000Z-4.json": "",
    "latest.json": body("9"),
    "20240105T000000000000Z-5.csv": body("8"),
}


def test_folder_loads_alike_at_once_and_file_by_file(spark, tmp_path):
    folder, out = tmp_path / "landing", lambda name: str(tmp_path / name)
    folder.mkdir()
    rows = lambda name: sorted(tuple(r) for r in F.loaded_rows(spark, out(name)).select("file_name", "export_id", "row_pos", "value", "year").collect())
    for name in sorted(FILES, reverse=True):
        (folder / name).write_text(FILES[name])
        F.start_file_load(spark, str(folder), out("stream"), out("checkpoint")).awaitTermination()
    F.load_folder(spark, str(folder), out("batch"))
    assert rows("stream") == rows("batch") == [("20240102T000000000002Z-2.json", 2, 0, 2.0, 2001)]
    reasons = {(r["file_name"][-6:], r["row_pos"], r["reason"]) for r in F.set_aside(spark, out("batch")).collect()}
    assert reasons == {("1.json", 1, "width"), ("2.json", 1, "width"), ("3.json", None, "parse"), ("4.json", None, "empty"), ("t.json", None, "status")}
    assert [r["file_name"] for r in empty_files(spark, str(folder)).collect()] == ["20240104T000000000000Z-4.json"]
    F.load_folder(spark, str(folder), out("batch"))
    assert rows("batch") == rows("stream")
