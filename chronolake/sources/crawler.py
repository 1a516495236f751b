"""Fetching one chain of pages inside a task.

This module is sent to the executors by value and must import nothing from the package.
"""

from __future__ import annotations

import http.client
import json
import re
import time
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import NamedTuple
from urllib.parse import urlsplit

# The limits of an extract, and the statuses with which a service asks to be tried again.
MAX_PAGES = 100
ATTEMPTS = 4
TIMEOUT_SECONDS = 30
RETRY_STATUSES = (429, 500, 502, 503, 504)

# Scheme, host and port of an absolute address; empty for a relative one.
ORIGIN = r"\A(?:[^:/?#]+://[^/?#]*)?"


class Response(NamedTuple):
    """What a service answered to one request."""

    http_status: int
    retry_after: int | None
    body: str | None


class HttpsTransport:
    """The transport to a real service. It verifies certificates and follows no redirect."""

    def __init__(self, start: Mapping) -> None:
        self._host = urlsplit(start["start_url"]).netloc

    def get(self, url: str, headers: Mapping[str, str]) -> Response:
        """Send one request. A timeout or a broken connection counts as a gateway timeout, which is tried again."""
        target = (
            urlsplit(url)._replace(scheme="", netloc="", fragment="").geturl() or "/"
        )
        try:
            with closing(
                http.client.HTTPSConnection(self._host, timeout=TIMEOUT_SECONDS)
            ) as connection:
                connection.request("GET", target, headers=dict(headers))
                answer = connection.getresponse()
                wait = answer.getheader("Retry-After", "")
                return Response(
                    answer.status,
                    int(wait) if wait.isdecimal() else None,
                    answer.read().decode(),
                )
        except UnicodeError:
            return Response(http.client.BAD_REQUEST, None, None)
        except (OSError, http.client.HTTPException):
            return Response(http.client.GATEWAY_TIMEOUT, None, None)

    def wait(self, seconds: float) -> None:
        """Pause between two attempts."""
        time.sleep(seconds)


def crawl(
    transport: HttpsTransport, start_url: str, token: str | None, max_pages: int
) -> Iterator[tuple[str, Response]]:
    """Follow ``next`` links and yield every attempt. The token is only ever sent over HTTPS to the start's origin."""
    if not start_url.startswith("https://"):
        yield start_url, Response(http.client.UPGRADE_REQUIRED, None, None)
        return
    headers = {"Authorization": f"Bearer {token}"} if token else {}
    visited, url = set(), start_url
    while (
        url
        and url not in visited
        and len(visited) < max_pages
        and _origin(url) == _origin(start_url)
    ):
        visited.add(url)
        for response in _request_with_retries(transport, url, headers):
            yield url, response
        url = _next_link(response)


def _request_with_retries(
    transport: HttpsTransport, url: str, headers: Mapping[str, str]
) -> Iterator[Response]:
    yield (response := transport.get(url, headers))
    for backoff in (2**retry for retry in range(ATTEMPTS - 1)):
        if response.http_status in RETRY_STATUSES:
            transport.wait(
                backoff
                if response.retry_after is None
                else max(response.retry_after, 1)
            )
            yield (response := transport.get(url, headers))


def _next_link(response: Response) -> str | None:
    try:
        link = json.loads(response.body)["next"]
    except (LookupError, RecursionError, TypeError, ValueError):
        return None
    return link if response.http_status < 300 and isinstance(link, str) else None


def _origin(url: str) -> str:
    return re.match(ORIGIN, url).group()
