"""A text model backed by a chat serving endpoint, and client-side rate limiting."""

import contextlib
import http.client
import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field

from rxtract.inference.batch import ErrorPolicy, TextModel

# A conservative value for English text, chosen to overestimate token counts.
BYTES_PER_TOKEN = 3

_RETRYABLE_STATUSES = frozenset({408, 425, 429, *range(500, 600)})
_BAD_REQUEST_STATUSES = frozenset({400, 413, 422})
_MAX_BACKOFF_SECONDS = 60.0


class EndpointConfigError(Exception):
    """The URL, model or token is misconfigured, so no request can succeed."""


class EndpointUnavailableError(Exception):
    """The endpoint temporarily failed to return a usable response."""


ENDPOINT_ERRORS = ErrorPolicy(
    fatal=(EndpointConfigError,), passing=(EndpointUnavailableError,)
)


@dataclass(frozen=True)
class ChatEndpoint:
    """An HTTP client for the standard chat completions API.

    Throttling, server errors and network errors are retried with exponential backoff, which also
    gives an endpoint that has scaled to zero time to start. ``token_variable`` names an executor
    environment variable that holds a bearer token, so no secret is serialized with the tasks.
    ``transport`` is a ``urlopen``-compatible callable, for example one that uses a proxy.
    """

    url: str
    model_name: str
    token_variable: str | None = None
    attempts: int = 8
    timeout_seconds: float = 120.0
    transport: Callable = urllib.request.urlopen

    def __post_init__(self) -> None:
        if not self.url.startswith(("http://", "https://")):
            raise EndpointConfigError(f"{self.url!r} is no HTTP address")

    def __call__(self, request: str) -> str | None:
        for attempt in range(self.attempts - 1):
            with contextlib.suppress(EndpointUnavailableError):
                return self._post(request)
            time.sleep(
                min(2.0**attempt, _MAX_BACKOFF_SECONDS) * random.uniform(0.5, 1.0)
            )
        return self._post(request)

    def _post(self, request: str) -> str | None:
        messages = [{"role": "user", "content": request}]
        body = json.dumps(
            {"model": self.model_name, "messages": messages, "temperature": 0}
        )
        http_request = urllib.request.Request(self.url, body.encode(), self._headers())
        try:
            with self.transport(http_request, timeout=self.timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if error.code in _BAD_REQUEST_STATUSES:
                raise
            error_cls = (
                EndpointUnavailableError
                if error.code in _RETRYABLE_STATUSES
                else EndpointConfigError
            )
            raise error_cls(f"{self.url} answered with status {error.code}") from error
        except (
            OSError,
            http.client.HTTPException,
            ValueError,
            LookupError,
            TypeError,
        ) as error:
            raise EndpointUnavailableError(ascii(error)) from error

    def _headers(self) -> dict[str, str]:
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            token = os.environ.get(self.token_variable, "").strip()
            if not token:
                raise EndpointConfigError(
                    f"{self.token_variable} is not set on the executors"
                )
            headers["Authorization"] = f"Bearer {token}"
        return headers


@dataclass
class RateLimitedModel:
    """A model wrapper that throttles each call based on the previous call's estimated token count.

    Each task has its own copy, so ``tokens_per_second`` is a per-task share of the endpoint limit.
    """

    model: TextModel
    tokens_per_second: float
    _free_at: float = field(default=float("-inf"), init=False, repr=False)

    def __call__(self, request: str) -> str | None:
        time.sleep(max(0.0, self._free_at - time.monotonic()))
        self._free_at = time.monotonic() + self._seconds_for(request)
        reply = self.model(request)
        self._free_at += self._seconds_for(reply or "")
        return reply

    def _seconds_for(self, text: str) -> float:
        return len(text.encode()) / BYTES_PER_TOKEN / self.tokens_per_second


def with_rate_limit(
    model: TextModel, tokens_per_second: int | None, callers: int
) -> TextModel:
    """Apply a rate limit split evenly across ``callers`` tasks, if the limit is positive."""
    has_limit = tokens_per_second is not None and tokens_per_second > 0
    return RateLimitedModel(model, tokens_per_second / callers) if has_limit else model
