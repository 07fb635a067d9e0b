"""HTTP fetching as a Spark stage: a table of requests in, a table of
responses out.

Each request row is fetched inside an Arrow-batched task with one
connection pool per task; the number of partitions of the request table
bounds the number of concurrent connections to the remote service. Only GET
is used, so a task that Spark retries simply fetches again; the responses
should be written (materialised) before being reused.

The transport is pluggable: :func:`urllib_transport` talks HTTP; any
callable taking the request row (a dict) and a timeout and returning
:class:`Response` can stand in, as :func:`recorded_transport` does. Connection
errors and timeouts are retried; HTTP error statuses are recorded, and retried
if asked for.
"""

from __future__ import annotations

import email.message
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from quire.session import ship_package

RESPONSE_SCHEMA = ("request_id bigint, url string, status int, content_type string, "
                   "body string, error string, attempts int")


@dataclass
class Response:
    status: int | None
    content_type: str | None
    body: bytes | None


Transport = Callable[[dict, float], Response]


def urllib_transport(request: dict, timeout: float) -> Response:
    """GET ``request['url']`` with the standard library. HTTP error statuses
    are returned as responses; connection failures raise ``OSError``."""
    req = urllib.request.Request(request["url"], method="GET",
                                 headers={"User-Agent": "quire-fetch"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as r:
            return Response(r.status, r.headers.get("Content-Type"), r.read())
    except urllib.error.HTTPError as e:
        return Response(e.code, e.headers.get("Content-Type") if e.headers else None, e.read())


def recorded_transport(request: dict, timeout: float) -> Response:
    """The next of the ``answers`` (``status`` and ``body``) that a request
    carries, in place of the web."""
    answer = request["answers"].pop(0)
    body = answer["body"]
    return Response(answer["status"], "text/plain; charset=utf-8", None if body is None else body.encode())


def decode_body(body: bytes | None, content_type: str | None) -> str | None:
    """Decode by the declared charset, else UTF-8 (undecodable bytes replaced)."""
    if body is None:
        return None
    charset = None
    if content_type:
        msg = email.message.Message()
        msg["content-type"] = content_type
        charset = msg.get_param("charset")
    try:
        return body.decode(charset or "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def fetch_one(request: dict, transport: Transport, timeout: float, retries: int,
              backoff: float, until_ok: bool = False) -> tuple[Response | None, str | None, int]:
    """Fetch with up to ``retries`` further attempts after a connection error
    and, with ``until_ok``, after an answer whose status isn't 200."""
    attempts = 0
    error = last = None
    while attempts <= retries:
        attempts += 1
        try:
            last, error = transport(request, timeout), None
            if last.status == 200 or not until_ok:
                return last, None, attempts
        except ValueError as e:  # not an address: trying again is no use
            return None, f"{type(e).__name__}: {e}", attempts
        except (OSError, http.client.HTTPException) as e:
            last, error = None, f"{type(e).__name__}: {e}"
        if attempts <= retries and backoff > 0:
            time.sleep(backoff * (2 ** (attempts - 1)))
    return last, error, attempts


def _fetch_batches(transport: Transport, timeout: float, retries: int, backoff: float, until_ok: bool):
    names = ["request_id", "url", "status", "content_type", "body", "error", "attempts"]
    schema = pa.schema([("request_id", pa.int64()), ("url", pa.string()),
                        ("status", pa.int32()), ("content_type", pa.string()),
                        ("body", pa.string()), ("error", pa.string()), ("attempts", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {n: [] for n in names}
            for row in batch.to_pylist():
                own = retries if row.get("retries") is None else min(retries, row["retries"])
                resp, error, attempts = fetch_one(row, transport, timeout, own, backoff, until_ok)
                out["request_id"].append(row["request_id"])
                out["url"].append(row["url"])
                out["status"].append(resp.status if resp else None)
                out["content_type"].append(resp.content_type if resp else None)
                out["body"].append(decode_body(resp.body, resp.content_type) if resp else None)
                out["error"].append(error)
                out["attempts"].append(attempts)
            yield pa.RecordBatch.from_pydict(out, schema=schema)
    return run


def fetch(requests: DataFrame, transport: Transport = urllib_transport, timeout: float = 30.0,
          retries: int = 3, backoff: float = 0.5, connections: int = 8, until_ok: bool = False) -> DataFrame:
    """Fetch every request row (``request_id``, ``url``, plus whatever the
    transport reads) and return one response row per request. A column
    ``retries`` allows a request fewer than the others."""
    ship_package(requests.sparkSession)
    spread = requests.repartition(connections)
    return spread.mapInArrow(_fetch_batches(transport, timeout, retries, backoff, until_ok),
                             RESPONSE_SCHEMA)
