"""Resolving not-modified revisits in web archives to the response they stand for.

A revisit record says that a page had not changed and holds no body. It is joined to the
latest earlier full response with the same canonical URL; its validators must agree, and
the headers that a not-modified answer may update replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update; others describe the stored body.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Captures of one URL are searched in periods of this many seconds.
PERIOD = 86_400


def canonical_url(url: Column) -> Column:
    """Scheme, ``www.``, default port, fragment, tracking parameters and final slash removed; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(www\.)?|#.*$", "")
    host, path = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), F.regexp_extract(bare, r"^[^/?]*(.*)$", 1)
    path = F.regexp_replace(path, r"(?<=[?&])(utm_\w+|fbclid|gclid)=[^&]*(&|$)", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(path, r"[/?&]+$", ""))


def _lower_names(headers: Column) -> Column:
    """A header map with lower-case names; of names that then agree, the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, status, response_id and headers.

    ``captures`` holds record_id, kind ("response" or "revisit"), url, captured_at
    (timestamp) and headers (map of text). ``status`` is "resolved"; "changed" if an ETag
    (compared weakly) or else a Last-Modified date is on both sides and differs; or
    "missing" if no response is earlier. Only resolved rows have a response_id and merged
    headers. Of responses at one moment the greatest record_id counts; a response at the
    revisit's own moment is not earlier. Revisits without a URL or time are missing, and
    repeated rows give repeated results.

    The latest response is found within the revisit's own day, else carried over from the
    URL's earlier days, so a URL with very many captures is spread over many tasks.
    """
    rows = captures.select(
        "record_id", "kind", "url", "captured_at", _lower_names(F.coalesce("headers", F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))).alias("headers")
    ).where(F.col("kind").isin("response", "revisit"))
    rows = rows.withColumn("page", canonical_url(F.col("url"))).withColumn("day", F.floor(F.unix_micros("captured_at") / (PERIOD * 1_000_000)))
    response = F.when((F.col("kind") == "response") & F.col("page").isNotNull() & F.col("captured_at").isNotNull(), F.struct("captured_at", "record_id"))
    rows = rows.withColumn("response", response)
    days = rows.groupBy("page", "day").agg(F.max("response").alias("latest"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col("page").alias("own_page"), F.col("day").alias("own_day"), F.max("latest").over(before).alias("carried"))
    own = Window.partitionBy("page", "day").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max("response").over(own)).where("kind = 'revisit'")
    found = found.join(carried, (found["page"] == carried["own_page"]) & (found["day"] == carried["own_day"]), "left")
    found = found.select("record_id", "url", "captured_at", "headers", F.coalesce("near", "carried")["record_id"].alias("response_id"))
    stored = rows.where("response is not null").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored")).dropDuplicates(["response_id"])
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    both = found.join(stored, "response_id", "left")
    differs = F.coalesce(tag(F.col("headers")) != tag(F.col("stored")), F.col("headers")["last-modified"] != F.col("stored")["last-modified"], F.lit(False))
    status = F.when(F.col("response_id").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    new = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(new, name)), new)
    only = lambda column: F.when(F.col("status") == "resolved", column)
    return both.withColumn("status", status).select("record_id", "url", "captured_at", "status", only(F.col("response_id")).alias("response_id"), only(merged).alias("headers"))
