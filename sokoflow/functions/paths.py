"""Request-path handling: query strings, percent-decoding and route templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sokoflow.functions.once import using


def without_query(path: Column) -> Column:
    """The path up to the first question mark."""
    return F.substring_index(path, "?", 1)


def percent_decode(segment: Column) -> Column:
    """Percent-decode as UTF-8; a plus sign stays a plus sign; null when the text cannot be decoded.

    Java's decoder replaces broken UTF-8 with U+FFFD instead of failing, so a replacement character
    that the raw text did not spell out marks the segment as undecodable. Most texts have nothing to decode.
    """
    spelled_out = F.upper(segment).contains("%EF%BF%BD") | segment.contains("�")
    decoded = using(F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), lambda d: F.when(~d.contains("�") | spelled_out, d))
    return F.when(segment.contains("%"), decoded).otherwise(segment)


def segment_after(path: Column, prefix: str, suffix: str = "") -> Column:
    """The single non-empty segment between ``prefix`` and ``suffix`` of a query-free path, else null."""
    pattern = "^" + _quote(prefix) + "([^/]+)" + _quote(suffix) + "$"
    seg = F.regexp_extract(path, pattern, 1)
    return F.when(path.rlike(pattern), seg)


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


# Route templates of the shop's API: (prefix, suffix, template), most specific first.
ROUTE_TEMPLATES = [
    ("/api/notifications/", "/unread-count", "/api/notifications/{phone}/unread-count"),
    ("/api/notifications/", "", "/api/notifications/{phone}"),
    ("/api/products/", "", "/api/products/{id}"),
    ("/api/orders/", "", "/api/orders/{order_id}"),
    ("/api/payments/status/", "", "/api/payments/status/{reference}"),
    ("/api/admin/products/", "", "/api/admin/products/{id}"),
    ("/api/admin/images/", "", "/api/admin/images/{filename}"),
    ("/uploads/", "", "/uploads/{file}"),
]


def route(path: Column) -> Column:
    """The route template of a request path (query string dropped); other paths unchanged."""
    p = without_query(path)
    expr = None
    for prefix, suffix, template in ROUTE_TEMPLATES:
        cond = segment_after(p, prefix, suffix).isNotNull()
        expr = F.when(cond, F.lit(template)) if expr is None else expr.when(cond, F.lit(template))
    return expr.otherwise(p)
