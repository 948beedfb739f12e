"""Tests for the paginated REST reader, using a fake API with token auth and malformed pages."""

import json
from io import BytesIO
from urllib.error import HTTPError

import pytest

from quayside import SourceConfig, Sources, Target
from quayside.errors import LoadError, NoValidRows
from quayside.sources import rest
from tests.compare import collect_in_arrival_order

URL = "https://desk.example/tickets"


def page(*ids: int) -> str:
    return json.dumps({"data": [{"id": id_} for id_ in ids]}, indent=1)


def make_fake_fetch(*pages: str, token: str | None = None) -> rest.Fetch:
    def fetch(url, headers):
        if headers.get("Authorization") != (token and f"Bearer {token}"):
            raise PermissionError(url)
        return {
            f"{URL}?page={page_number}": body
            for page_number, body in enumerate(pages, start=1)
        }.get(url)

    return fetch


def test_api_source_authenticates_and_reads_all_pages_in_order(spark):
    config = SourceConfig(
        Target("t"),
        source_type="api",
        datasource="desk",
        source_path="/tickets",
        num_partitions=2,
    )
    fetch = make_fake_fetch(
        *(page(2 * n, 2 * n + 1) for n in range(12)), token="made-up"
    )
    secrets = {"DESK_URL": "https://desk.example/", "DESK_TOKEN": "made-up"}
    df = Sources(spark, secrets=secrets, fetch=fetch).read(config)
    assert collect_in_arrival_order(df) == [(id_,) for id_ in range(24)]


def read(spark, fetch: rest.Fetch):
    return rest.parse_api_records(rest.fetch_responses(spark, URL, fetch=fetch))


def test_pagination_continues_past_empty_page(spark):
    fetch = make_fake_fetch(page(1), page(), page(3), page(), page(), page(4))
    assert collect_in_arrival_order(read(spark, fetch)) == [(1,), (3,), (4,)]


def test_pagination_continues_past_batches_of_empty_pages(spark):
    fetch = make_fake_fetch(*map(page, range(4)), *[page()] * 24, page(4))
    assert collect_in_arrival_order(read(spark, fetch)) == [(id_,) for id_ in range(5)]


def test_pagination_terminates_on_endless_empty_pages(spark):
    first_page, empty_page = page(1), page()
    df = read(
        spark, lambda url, headers: first_page if url.endswith("=1") else empty_page
    )
    assert collect_in_arrival_order(df) == [(1,)]


@pytest.mark.parametrize("body", ['{"error": "busy"}', page(2)[:-5], None])
def test_page_without_valid_response_fails_read(spark, body):
    with pytest.raises(LoadError, match="page 2 has no answer"):
        read(spark, make_fake_fetch(page(1), body, page(3)))


def test_uses_first_valid_recorded_response_for_token(frame):
    attempts = [
        ("old", 200, page(1)),
        ("new", 500, page(2)),
        ("new", 200, page(3) + "x"),
    ]
    attempts += [("new", 200, page(4)), ("new", 200, page(5))]
    recorded_df = frame(
        "source_path STRING, page INT, response_no INT, token STRING, http_status INT, body STRING",
        *(
            ("tickets", 1, response_no, *attempt)
            for response_no, attempt in enumerate(attempts)
        ),
        ("other", 2, 0, "new", 500, ""),
    )
    responses_df = rest.read_recorded_responses(recorded_df, "tickets", "new")
    assert collect_in_arrival_order(rest.parse_api_records(responses_df)) == [(4,)]


def test_resource_without_pages_raises_no_valid_rows(spark):
    with pytest.raises(NoValidRows):
        read(spark, make_fake_fetch())


def test_read_fails_when_api_ignores_page_number(spark):
    body = page(1)
    with pytest.raises(LoadError, match="no new readable page"):
        read(spark, lambda url, headers: body)


@pytest.fixture
def answer(monkeypatch):
    """Return a helper that stubs the next HTTP status codes and returns the captured requests."""

    def stub_responses(*statuses: int) -> list:
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if (status := statuses[len(requests) - 1]) != 200:
                raise HTTPError(URL, status, "", None, None)
            return BytesIO(b"body")

        monkeypatch.setattr(rest, "urlopen", fake_urlopen)
        monkeypatch.setattr(rest.time, "sleep", lambda seconds: None)
        return requests

    return stub_responses


def test_http_get_retries_transient_errors_and_omits_credentials_on_redirect(answer):
    requests = answer(429, 503, 200)
    assert rest.http_get(URL, {"Authorization": "made-up"}) == "body"
    assert requests[-1].unredirected_hdrs == {"Authorization": "made-up"}


def test_http_get_returns_none_on_404(answer):
    answer(404)
    assert rest.http_get(URL, {}) is None


@pytest.mark.parametrize("statuses", [[401], [500] * 5])
def test_http_get_raises_on_non_retryable_error_or_exhausted_retries(answer, statuses):
    requests = answer(*statuses)
    with pytest.raises(HTTPError):
        rest.http_get(URL, {})
    assert len(requests) == len(statuses)
