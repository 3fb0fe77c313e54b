"""Paging and retries of the distributed fetch, with an in-process stand-in service."""

import json

from airshed import tasks
from airshed.plans import fetching
from airshed.plans import jobs as J
from airshed.schemas import LANDED
from airshed.sources.fetch import fetch_pages, fetch_request, pages_needed
from airshed.sources.landed import Landing


def service(total, fail_page=None, failures=0):
    calls = []

    def transport(path, params):
        calls.append(params["page"])
        if params["page"] == fail_page and calls.count(fail_page) <= failures:
            return 500, ""
        start = (params["page"] - 1) * params["limit"]
        n = max(0, min(params["limit"], total - start))
        return 200, json.dumps({"results": [{"i": start + k} for k in range(n)]})
    return transport, calls


def test_requests_per_row_count():
    for rows, expected in [(0, 1), (199, 1), (200, 2), (401, 3)]:
        transport, calls = service(rows)
        pages = fetch_request(transport, "/x", {}, sleep=lambda s: None)
        assert len(calls) == expected == pages_needed(rows)
        assert sum(len(json.loads(b)["results"]) for _, _, b in pages) == rows


def test_each_page_is_parsed_once(monkeypatch):
    parsed, really = [], json.loads
    monkeypatch.setattr("airshed.sources.fetch.json.loads", lambda text: parsed.append(text) or really(text))
    transport, calls = service(450)
    fetch_request(transport, "/x", {}, sleep=lambda s: None)
    assert len(parsed) == len(calls) == 3


def test_retries_then_gives_up_all_or_nothing(spark):
    waits = []
    transport, calls = service(450, fail_page=2, failures=2)
    pages = fetch_request(transport, "/x", {}, sleep=waits.append)
    assert len(pages) == 3 and waits == [1.0, 2.0]
    transport, _ = service(450, fail_page=2, failures=5)
    req = spark.createDataFrame([("r1", "/x", "{}")], "request_id string, path string, params string")
    rows = fetch_pages(req, transport, sleep=lambda s: None).collect()
    assert len(rows) == 1 and rows[0].error and rows[0].body is None


def _air_service(broken=()):
    """A made-up service: one station with two pm25 sensors, each with a reading an hour."""
    def transport(path, params):
        if path in broken:
            return 500, ""
        if path == "/v3/countries":
            results = [{"id": 7, "code": "XA", "name": "Examplia"}, {"id": 8, "code": "XB", "name": "Elsewhere"}]
        elif path == "/v3/locations":
            assert params["countries_id"] == 7  # only requested countries are asked for
            results = [{"id": 70, "name": "Harbour", "locality": "Sample Town"},
                       {"id": 71, "name": "Hill", "locality": "Other Town"}]
        elif path == "/v3/locations/70":
            pm25 = {"id": 2, "name": "pm25", "units": "µg/m³"}
            results = [{"id": 70, "sensors": [{"id": 701, "parameter": pm25}, {"id": 702, "parameter": pm25}]}]
        else:
            sensor = int(path.split("/")[3])
            first, last = params["datetime_from"][:13], params["datetime_to"][:13]
            hours = [f"2025-06-{d:02d}T{h:02d}" for d in range(1, 31) for h in range(24)]
            results = [{"value": "oops" if h.endswith("T05") else sensor - 700,
                        "period": {"datetimeFrom": {"utc": f"{h}:00:00Z"}}}
                       for h in hours if first <= h <= last and (sensor == 701 or h.endswith("T12"))]
        start = (params["page"] - 1) * params["limit"]
        return 200, json.dumps({"results": results[start:start + params["limit"]]})
    return transport


def _run(land, wh, as_of, failures=None, **service):
    """The stored facts after a run; ``failures`` gets what failed per station."""
    got, load = fetching.fetch_and_load(land, wh, _air_service(**service), as_of, parallelism=2,
                                        sleep=lambda s: None)
    assert wh.marked(load.run, "incomplete") == bool(service)
    if failures is not None:
        failures.append([tuple(r) for r in fetching.station_failures(got, wh).collect()])
    return {r.measurement_timestamp.strftime("%dT%H"): float(r.value) for r in J.facts_by_id(wh).collect()}


def test_fetches_from_the_watermark_and_loads(spark):
    land = Landing(spark, "unused", report_scopes=spark.createDataFrame(
        [(1, None, " EXAMPLIA", "sample town"), (2, None, "Nowhere", "x")], LANDED["report_scopes"]),
        monitor_config=spark.createDataFrame([(2, "pm25", "µg/m³")], LANDED["monitor_config"]))
    wh = tasks.fresh_warehouse(spark, "fetch")
    first = _run(land, wh, "2025-06-10T00:00:00Z")
    # Seven days back, both ends included; 05:00 is rejected each day, and at noon the later sensor wins.
    assert len(first) == 7 * 23 + 1 and min(first) == "03T00" and max(first) == "10T00"
    assert first["04T12"] == 2 and first["04T13"] == 1
    assert wh.read_quarantine().count() == 7
    # While one of the two sensors fails, the other loads, but the watermark passes nothing.
    broken, failures = ["/v3/sensors/702/measurements"], []
    half = _run(land, wh, "2025-06-12T00:00:00Z", failures, broken=broken)
    assert len(half) == 9 * 23 + 1 and half["11T12"] == 1
    # The next run starts at the watermark, however old, over more than one page.
    last = _run(land, wh, "2025-06-21T00:00:00Z", failures)
    assert len(last) == 18 * 23 + 1 and last["11T12"] == last["15T12"] == 2
    # Stored countries stand in for the catalogue; without a listing or sensor list, a station waits.
    assert _run(land, wh, "2025-06-22T00:00:00Z", failures, broken=["/v3/locations"]) == last
    assert _run(land, wh, "2025-06-22T00:00:00Z", failures, broken=["/v3/locations/70"]) == last
    more = _run(land, wh, "2025-06-22T00:00:00Z", failures, broken=["/v3/countries"])
    assert len(more) == 19 * 23 + 1
    assert failures == [[(70, f)] for f in ("readings", None, "listing", "sensors", None)]
