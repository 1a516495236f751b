"""Tests for recorded and live paginated API extracts. The service is mocked; its URLs and token are dummy values."""

import http.client
import json
from unittest.mock import MagicMock

import pytest

from chronolake.entities import ORDERS
from chronolake.operators import graph
from chronolake.sources import crawler
from chronolake.sources.crawler import Response
from chronolake.sources.live_api import fetch_responses
from chronolake.sources.paged_api import audit_extracts, read_extracts
from tests.support import make_df, order, rows

START_URL = "https://shop.example/orders"
TOKEN = "made-up-token"


def make_page(next_url=None, *order_ids):
    return Response(
        200, None, json.dumps({"data": list(map(order, order_ids)), "next": next_url})
    )


def make_page_chain(start_url, page_count):
    urls = [start_url, *(f"{start_url}/{i}" for i in range(1, page_count))]
    return {
        url: [make_page(next_url, url)]
        for url, next_url in zip(urls, [*urls[1:], None])
    }


def make_mock_transport(responses_by_url):
    """Build a mock transport class that returns each URL's responses in order and records requests and waits."""

    class MockTransport:
        def __init__(self, start=None):
            self.requests, self.waits = [], []

        def get(self, url, headers):
            self.requests.append(url)
            is_authorized = headers == {"Authorization": f"Bearer {TOKEN}"}
            return (
                responses_by_url[url][self.requests.count(url) - 1]
                if is_authorized
                else Response(401, None, None)
            )

        def wait(self, seconds):
            self.waits.append(seconds)

    return MockTransport


def test_crawler_makes_four_attempts_with_backoff_or_retry_after():
    retryable_responses = [Response(503, None, None), Response(429, 9, None)] + [
        Response(500, None, None)
    ] * 3
    transport = make_mock_transport({START_URL: retryable_responses})()
    assert len(list(crawler.crawl(transport, START_URL, TOKEN, 100))) == 4
    assert transport.waits == [1, 9, 4]


@pytest.mark.parametrize(
    "link",
    [
        START_URL,
        "/orders/2",
        "http://shop.example/2",
        "https://shop.example:444/2",
        "https://shop.example@other.example/2",
    ],
)
def test_token_is_not_sent_to_cyclic_or_cross_origin_links(link):
    transport = make_mock_transport({START_URL: [make_page(link)]})()
    list(crawler.crawl(transport, START_URL, TOKEN, 100))
    assert transport.requests == [START_URL]


def test_no_request_is_sent_without_https():
    transport = make_mock_transport({})()
    list(crawler.crawl(transport, "http://shop.example/orders", TOKEN, 100))
    assert transport.requests == []


def test_https_transport_sets_timeout_and_treats_timeouts_as_retryable(monkeypatch):
    connection_cls = MagicMock()
    monkeypatch.setattr(http.client, "HTTPSConnection", connection_cls)
    response = connection_cls.return_value.getresponse.return_value
    response.status, response.getheader.return_value, response.read.return_value = (
        429,
        "7",
        "é".encode(),
    )
    transport = crawler.HttpsTransport({"start_url": START_URL})

    assert transport.get(f"{START_URL}?page=2#top", {"a": "b"}) == Response(429, 7, "é")
    connection_cls.assert_called_once_with("shop.example", timeout=30)
    connection_cls.return_value.request.assert_called_once_with(
        "GET", "/orders?page=2", headers={"a": "b"}
    )
    connection_cls.return_value.request.side_effect = TimeoutError
    assert transport.get(START_URL, {}).http_status in crawler.RETRY_STATUSES


@pytest.mark.parametrize("links_in_one_row", [graph.LINKS_IN_ONE_ROW, 10])
def test_live_extracts_are_atomic(spark, monkeypatch, links_in_one_row):
    monkeypatch.setattr(graph, "LINKS_IN_ONE_ROW", links_in_one_row)
    responses_by_url = {
        **make_page_chain(f"{START_URL}/full", 100),
        **make_page_chain(f"{START_URL}/long", 101),
        f"{START_URL}/busy": [Response(503, None, None)] * 3
        + [make_page("", "O1", "O1")],
        f"{START_URL}/down": [Response(503, None, None)] * 4 + [make_page()],
        f"{START_URL}/loop": [make_page(f"{START_URL}/loop", "O2")],
        f"{START_URL}/moved": [make_page(None, "O3")._replace(http_status=301)],
        f"{START_URL}/thin": [Response(200, None, '{"data": [{"order_id": "O4"}]}')],
    }
    start_urls = [
        f"{START_URL}/{name}"
        for name in ("busy", "busy", "down", "full", "long", "loop", "moved", "thin")
    ]
    start_urls = make_df(spark, zip([*start_urls, "ftp://x"]), "start_url string")
    responses_df = fetch_responses(
        start_urls, TOKEN, transport=make_mock_transport(responses_by_url)
    )

    assert [row[1:] for row in rows(audit_extracts(responses_df))] == [
        ("insecure", 0, 0),
        ("ok", 1, 2),
        ("unavailable", 0, 0),
        ("ok", 100, 100),
        ("page_limit", 100, 100),
        ("cycle", 1, 1),
        ("redirect", 0, 0),
        ("ok", 1, 1),
    ]
    extracts = read_extracts(responses_df, ORDERS)
    full_extract_rows = [
        (page_no, 0, url)
        for page_no, url in enumerate(make_page_chain(f"{START_URL}/full", 100), 1)
    ]
    assert rows(extracts.records, "page_no", "position", "order_id") == sorted(
        [(1, 0, "O1"), (1, 1, "O1"), *full_extract_rows]
    )
    assert (f"{START_URL}/thin", "bad_record") in rows(extracts.failures)
    assert TOKEN not in str(rows(responses_df))
