"""Sending planned requests through a transport."""

import io
import json
from urllib.error import HTTPError
from envseries.sources import service

RUN_TIME = "2024-04-11 00:00:00"


def test_pauses_grow_and_are_shared(monkeypatch):
    now, pauses = [100.0], []

    def sleep(seconds):
        if seconds:
            pauses.append(round(seconds, 6))
        now[0] += seconds
    monkeypatch.setattr(service.time, "monotonic", lambda: now[0])
    monkeypatch.setattr(service.time, "sleep", sleep)
    requests = [{"request_key": str(i)} for i in range(50)]
    replies = list(service.call_service(requests, lambda request, call: (None, None), 5, 0.2))
    assert pauses == [0.2, 0.4, 0.8, 1.6, 3.2]
    assert len(replies) == 50 and {(r["status"], r["attempts"], r["usable"]) for r in replies} == {(None, 6, False)}


def test_usable_replies():
    assert service.is_usable(200, '[{"a": 1}, 2]')
    for status, body in [(500, "[{}]"), (200, None), (200, ""), (200, "[]"), (200, '{"error": true}'), (200, "[1]"), (200, '[{"a": 1'),
                         (200, "[" * 100_000), (None, None)]:
        assert not service.is_usable(status, body)


def test_http_get_sends_the_planned_request(monkeypatch):
    request = {"url": "https://service.invalid/v1", "latitude": 52.5, "longitude": 13.4, "hourly": ["dust", "pm10"], "timezone": None,
               "start_date": "2024-01-01", "end_date": "2024-01-02"}
    seen = []

    def answer(url, timeout):
        seen.append(url)
        if len(seen) == 2:
            raise HTTPError(url, 429, "too many", {}, io.BytesIO(b"slow down"))
        reply = io.BytesIO(json.dumps([{}]).encode())
        reply.status = 200
        return reply
    monkeypatch.setattr(service, "urlopen", answer)
    assert service.http_get(request, 1) == (200, "[{}]")
    assert service.http_get(request, 2) == (429, "slow down")
    assert seen[0] == ("https://service.invalid/v1?latitude=52.5&longitude=13.4&start_date=2024-01-01&end_date=2024-01-02"
                       "&hourly=dust%2Cpm10")
