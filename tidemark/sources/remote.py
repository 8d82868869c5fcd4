"""Distributed HTTP fetching on executors, with authentication, rate limiting and retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http import HTTPStatus
from string import Formatter
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, lit, replace, url_encode
from pyspark.sql.types import StructType

from tidemark.functions.clock import LOCAL_ZONE
from tidemark.functions.columns import named
from tidemark.session import reliable_checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

#: Sends one request given its URL, form data and headers, and returns the response body.
Transport = Callable[[str, str | None, Mapping[str, str]], str]

_RESPONSE_SCHEMA = "attempt INT, fetched_at TIMESTAMP_NTZ, body STRING, error STRING"
_RESPONSE_ARROW_TYPES = (pa.int32(), pa.timestamp("us"), pa.string(), pa.string())
_RETRYABLE_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
)
_TIMEOUT_SECONDS = 30
# Maximum number of requests whose responses a task buffers in memory.
_REQUESTS_PER_CHUNK = 64


def http_transport(url: str, form: str | None, headers: Mapping[str, str]) -> str:
    """Send a GET request to ``url``, or a POST if ``form`` is given, and return the body."""
    request = Request(url, None if form is None else form.encode())
    # Credentials must not be forwarded on a redirect to another host.
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode(response.headers.get_content_charset() or "utf-8")


@dataclass(frozen=True)
class Service:
    """An HTTP endpoint and its authentication, rate limit and retry settings.

    ``url`` and ``form`` are templates whose ``{fields}`` refer to request columns. ``log_in``
    returns authentication headers; each task calls it before its first request and after a 401.
    ``requests_per_second`` is the combined rate limit across all ``connections``.
    """

    url: str = field(repr=False)
    form: str | None = field(default=None, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    log_in: Callable[[], Mapping[str, str]] = dict
    connections: int = 4
    requests_per_second: float | None = None
    attempts: int = 3
    wait_seconds: float = 5.0
    transport: Transport = http_transport


def render_url_template(template: str | None) -> Column:
    """Replace each ``{field}`` with its URL-encoded column value, or an empty string if null."""
    if template is None:
        return lit(None).cast("string")
    segments = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        segments.append(lit(literal_text))
        if field_name:
            encoded = url_encode(col(field_name).cast("string"))
            segments.append(replace(encoded, lit("+"), lit("%20")))
    return concat_ws("", *segments)


class _ServiceClient:
    """Per-task HTTP client that handles authentication, rate limiting and retries."""

    def __init__(self, service: Service):
        self._service = service
        self._credentials: Mapping[str, str] | None = None
        rate_limit = service.requests_per_second
        self._pause = 0.0 if rate_limit is None else service.connections / rate_limit
        self._next_turn = time.monotonic()

    def attempts(self, url: str, form: str | None) -> Iterator[tuple]:
        """Yield the number, timestamp, body and error of each attempt.

        Retries with exponential backoff until success, a non-retryable error or the attempt limit.
        """
        for attempt in range(1, self._service.attempts + 1):
            body, error, is_final = self._attempt(url, form)
            yield attempt, datetime.now(timezone(LOCAL_ZONE)).replace(
                tzinfo=None
            ), body, error
            if is_final or attempt == self._service.attempts:
                return
            time.sleep(self._service.wait_seconds * 2 ** (attempt - 1))

    def _attempt(
        self, url: str, form: str | None
    ) -> tuple[str | None, str | None, bool]:
        if (delay_seconds := self._next_turn - time.monotonic()) > 0:
            time.sleep(delay_seconds)
        self._next_turn = time.monotonic() + self._pause
        try:
            if self._credentials is None:
                self._credentials = self._service.log_in()
            headers = {**self._service.headers, **self._credentials}
            return self._service.transport(url, form, headers), None, True
        except HTTPError as exc:
            if exc.code == HTTPStatus.UNAUTHORIZED:
                self._credentials = None
            is_final = exc.code < 500 and exc.code not in _RETRYABLE_STATUSES
            return None, f"HTTP {exc.code}: {exc.reason}", is_final
        except Exception as exc:
            # Record only the exception type: the message may include a URL containing a secret.
            return None, type(exc).__name__, False


def fetch(
    requests_df: DataFrame, service: Service, shared: DataFrame | None = None
) -> DataFrame:
    """Send the requests eagerly and return one row per attempt with its ``body`` or ``error``.

    A failed request never aborts the others. Responses are checkpointed, so neither a second
    action nor a later executor loss resends the requests.

    Large fields common to many requests can be passed in ``shared``, a small lookup table that is
    broadcast-joined on the common columns. They fill the templates but are not shuffled or returned.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _ServiceClient(service)
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_CHUNK):
                yield _fetch_batch(batch.slice(offset, _REQUESTS_PER_CHUNK), client)

    partitioned_df = requests_df.repartition(service.connections)
    if shared is not None:
        join_keys = [name for name in shared.columns if name in requests_df.columns]
        partitioned_df = partitioned_df.join(broadcast(shared), join_keys, "left")
    rendered_df = partitioned_df.select(
        *map(named, requests_df.columns),
        render_url_template(service.url).alias("_url"),
        render_url_template(service.form).alias("_form"),
    )
    schema = StructType([*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    return reliable_checkpoint(rendered_df.mapInArrow(fetch_partition, schema))


def _fetch_batch(
    request_batch: pa.RecordBatch, client: _ServiceClient
) -> pa.RecordBatch:
    requests = zip(
        request_batch["_url"].to_pylist(), request_batch["_form"].to_pylist()
    )
    attempts = [
        (row_index, *attempt)
        for row_index, request in enumerate(requests)
        for attempt in client.attempts(*request)
    ]
    row_indices, *columns = zip(*attempts)
    response_batch = request_batch.drop_columns(["_url", "_form"]).take(
        list(row_indices)
    )
    column_names = ("attempt", "fetched_at", "body", "error")
    for name, arrow_type, values in zip(column_names, _RESPONSE_ARROW_TYPES, columns):
        response_batch = response_batch.append_column(
            name, pa.array(values, arrow_type)
        )
    return response_batch
