"""JSON responses and city distances.  Responses and cities are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pressoir.plans import geo

LIBRARY = {"nhits": 2, "parameters": {}, "records": [
    {"datasetid": "d", "recordid": "r1", "fields": {"nombre_de_reservations": 31, "auteur": "A, B"},
     "record_timestamp": "2021-05-04T10:30:00+02:00"},
    {"datasetid": "d", "recordid": "r2", "fields": {"nombre_de_reservations": 12},
     "record_timestamp": "2021-05-04T08:30:00+00:00"}]}
MEDICINES = [{"codeCIS": 1, "denomination": "ALPHA 500 mg, comprimé pelliculé"},
             {"codeCIS": 2, "denomination": "BETA 2,5 mg, gel"},
             {"codeCIS": 3, "denomination": "GAMMA, solution"},
             {"codeCIS": 4, "denomination": "DELTA 10mg"},
             {"denomination": None}]


@pytest.fixture()
def responses(spark, tables_dir):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "library", t, 200, json.dumps(LIBRARY)), (1, "library", t, 200, json.dumps(LIBRARY)),
            (2, "medicines", t, 200, json.dumps(MEDICINES)), (3, "medicines", t, 503, '{"error": "x"}'),
            (4, "medicines", t, 200, '[{"codeCIS": 5, "deno'), (5, "library", t, 200, "[]"),
            (6, "library", t, 200, '{"nhits": 0, "records": []}'), (7, "other", t, 200, "{}")]
    return tables_dir(spark.createDataFrame(rows, "response_id long, endpoint string, requested_at timestamp, "
                                                  "status int, body string"), "api_responses")


def test_route_distances_and_statuses(spark, tables_dir):
    cities = [(1, "Paris", 48.8566, 2.3522), (2, "Lyon", 45.764, 4.8357), (3, "paris", 0.0, 0.0),
              (4, "Nulle", None, 1.0)]
    tables_dir(spark.createDataFrame(cities, "city_id long, name string, gps_lat double, gps_lng double"), "cities")
    t = dt.datetime(2024, 3, 31, 23, 30)
    routes = [(1, "PARIS", "lyon", t), (2, "Paris", "Atlantis", t), (3, "Atlantis", "Lyon", t),
              (4, None, None, t), (5, "Lyon", "Lyon", t), (6, "Nulle", "Lyon", t), (7, " Paris", "Lyon", t)]
    base = tables_dir(spark.createDataFrame(routes, "route_id long, origin string, destination string, "
                                                    "requested_at timestamp"), "routes")
    got = {r["route_id"]: (r["status"], r["distance_km"]) for r in geo.route_distances(spark, base).collect()}
    assert got[1][0] == "ok" and abs(got[1][1] - 391.499) < 0.001
    assert got[2] == ("destination_not_found", None) and got[3] == ("origin_not_found", None)
    assert got[4] == ("both_not_found", None) and got[5] == ("ok", 0.0)
    assert got[6] == ("ok", None) and got[7] == ("origin_not_found", None)
    months = {(r["month"], r["status"]): r["requests"] for r in geo.route_status_summary(spark, base).collect()}
    assert months[(dt.date(2024, 3, 1), "ok")] == 3
