"""Fetch stage with a made-up transport (no network): retries on connection
errors, recorded HTTP errors, charset decoding."""

from quire.sources.fetch import Response, decode_body, fetch


def _flaky_transport():
    calls = {}

    def transport(request, timeout):
        n = calls.get(request["request_id"], 0) + 1
        calls[request["request_id"]] = n
        if request["mode"] == "flaky" and n <= 2:
            raise ConnectionError("refused")
        if request["mode"] == "down":
            raise TimeoutError("timed out")
        if request["mode"] == "error":
            return Response(500, "text/html", b"<h1>oops</h1>")
        return Response(200, "text/html; charset=iso-8859-1", "£9.50".encode("latin-1"))
    return transport


def test_fetch_retries_and_records(spark):
    reqs = spark.createDataFrame(
        [(1, "http://shop.example/a", "flaky"), (2, "http://shop.example/b", "error"),
         (3, "http://shop.example/c", "down")], "request_id bigint, url string, mode string")
    got = {r.request_id: r for r in fetch(reqs, _flaky_transport(), retries=3, backoff=0.0,
                                          connections=1).collect()}
    assert (got[1].status, got[1].body, got[1].attempts, got[1].error) == (200, "£9.50", 3, None)
    assert (got[2].status, got[2].body, got[2].attempts) == (500, "<h1>oops</h1>", 1)
    assert got[3].status is None and got[3].attempts == 4 and got[3].error.startswith("TimeoutError")


def test_decode_body_uses_declared_charset_else_utf8():
    assert decode_body("é".encode("latin-1"), "text/html; charset=ISO-8859-1") == "é"
    assert decode_body("é".encode("utf-8"), "text/html") == "é"
    assert decode_body(None, None) is None
