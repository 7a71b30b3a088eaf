"""Streams that stop and restart keep exactly the batch answer.  Pages and API responses here
are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pressoir.plans import adverts
from pressoir.streaming import state as streaming_state
from pressoir.streaming.adverts import ingest_advert_pages
from pressoir.streaming.library import ingest_library_responses


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"tmp-{name}"))
    src = folder / f"tmp-{name}"
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(src / f, folder / "source" / f"{name}.parquet")


def test_advert_stream_with_late_rows(spark, tmp_path):
    (tmp_path / "source").mkdir()
    page = "<strong class='sizeD'>{} €</strong>"
    url = "https://autos.example.test/annonce-{}.html"
    schema = "page_id long, url string, region string, fetched_at timestamp, html string"
    t = dt.datetime(2024, 1, 1)
    first = [(1, url.format(1), "A", t + dt.timedelta(days=5), page.format(500)),
             (2, url.format(2), "A", t, page.format(100))]
    late = [(3, url.format(1), "B", t, page.format(1)),                          # older: ignored
            (4, url.format(2), "C", t, page.format(200))]                        # same time, greater id
    args = (str(tmp_path / "state"), str(tmp_path / "checkpoint"), 1)
    _land(spark, first, schema, tmp_path, "a")
    ingest_advert_pages(spark, str(tmp_path / "source"), *args)
    _land(spark, late, schema, tmp_path, "b")
    state = ingest_advert_pages(spark, str(tmp_path / "source"), *args)
    got = {r["url"]: (r["page_id"], r["region"], r["price"]) for r in state.collect()}
    assert got == {url.format(1): (1, "A", 500), url.format(2): (4, "C", 200)}
    again = ingest_advert_pages(spark, str(tmp_path / "source"), *args)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))
    # The batch job over all rows gives the same table.
    all_rows = spark.read.parquet(str(tmp_path / "source"))
    batch = adverts.latest_records(adverts.records_of(all_rows)).select(*state.columns)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, state.collect()))


def test_library_stream_keeps_the_newest_record(spark, tmp_path):
    (tmp_path / "source").mkdir()
    schema = "response_id long, endpoint string, requested_at timestamp, status int, body string"

    def body(n, ts):
        return json.dumps({"records": [{"recordid": "r", "fields": {"nombre_de_reservations": n},
                                        "record_timestamp": ts}]})
    t = dt.datetime(2024, 1, 1)
    _land(spark, [(2, "library", t, 200, body(20, "2024-01-02T00:00:00+00:00"))], schema, tmp_path, "a")
    args = (str(tmp_path / "state"), str(tmp_path / "checkpoint"), 1)
    ingest_library_responses(spark, str(tmp_path / "source"), *args)
    _land(spark, [(1, "library", t, 200, body(99, "2024-01-02T01:00:00+02:00")),   # an older instant
                  (3, "library", t, 503, body(5, "2025-01-01T00:00:00+00:00")),    # an error response
                  (4, "library", t, 200, "{bad")], schema, tmp_path, "b")
    state = ingest_library_responses(spark, str(tmp_path / "source"), *args).collect()
    assert [(r["recordid"], r["reservations"], r["response_id"]) for r in state] == [("r", 20, 2)]


def test_merged_parts_hold_every_batch(spark, tmp_path, monkeypatch):
    """Batches with gaps, repeats and a stop before a merge; a read opens few of them."""
    monkeypatch.setattr(streaming_state, "FANOUT", 3)
    schema = spark.createDataFrame([], "k long, at long, v string").schema
    args = schema, "k", ["at", "v"]
    latest = {}
    for batch in [*range(14), 4, 20]:
        rows = [(k, (7 * batch + 5 * k) % 23, f"{batch}.{k}") for k in range(batch % 3, 9, 2)]
        for k, at, v in rows:
            latest[k] = max(latest.get(k, (-1, "")), (at, v))
        streaming_state.write_part(spark, str(tmp_path), (0, batch), spark.createDataFrame(rows, schema))
        if batch not in (5, 8):
            streaming_state.compact(spark, str(tmp_path), *args)
    got = {r["k"]: (r["at"], r["v"]) for r in streaming_state.read_state(spark, str(tmp_path), *args).collect()}
    assert got == latest
    parts = streaming_state.parts_to_read(streaming_state._finished(spark, str(tmp_path)))
    assert parts == [(0, 12), (0, 13), (0, 20), (1, 3), (2, 0)]


def test_a_thousand_batches_are_few_parts():
    finished = {(level, n) for level in range(4) for n in range(1234 // 10 ** level)}
    assert len(streaming_state.parts_to_read(finished)) == 1 + 2 + 3 + 4
