"""Web captures that a server answered with "not modified", resolved to the page they stand for.

A crawler's archive holds full responses and revisit records: short answers that
say a page is unchanged, without its body. Each revisit is joined to the latest
earlier full response of the same canonical URL. It resolves if the validators that
it repeats (entity tag, else modification date) are those of that response, whose
headers are then updated by the ones a "not modified" answer may change.

The as-of join works in slices of time: each slice looks back within itself and gets
the last response of the slices before it, so the captures of one URL never need to
meet in one task. Of equal times, none counts as earlier. Revisits without a URL or
time stay unresolved, and responses without one resolve nothing; text that is no URL
stands for itself. Repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from verba.operators.materialize import materialize

#: Headers that a "not modified" answer may bring up to date (RFC 9110, 15.4.5).
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")

RESOLVED, NONE_EARLIER, CHANGED = "resolved", "no earlier response", "validators differ"


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www``, default port, fragment or last slash; sorted query."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^[A-Za-z]+://(?:[^/?@]*@)?([^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r":(?:80|443)?$", ""), r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[A-Za-z]+://[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    page = F.concat(site, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(site != "", page).when(bare != "", bare)


def header_fields(block: Column) -> Column:
    """The fields of an HTTP header block as an array of ``name`` (lower case) and ``value``."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda line: F.regexp_like(line, F.lit(r"^[^\s:]+:")))
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.regexp_extract(line, r"^([^:]+):", 1)).alias("name"),
            F.trim(F.regexp_extract(line, r"^[^:]+:(.*)$", 1)).alias("value"),
        ),
    )


def _value(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def _same_page(revisit: Column, response: Column) -> Column:
    """Whether the validators agree; a revisit that repeats none is taken at its word."""
    tag, date = _value(revisit, "etag"), _value(revisit, "last-modified")
    strong = F.regexp_replace(tag, "^W/", "") == F.regexp_replace(_value(response, "etag"), "^W/", "")
    agrees = F.when(tag.isNotNull(), strong).when(date.isNotNull(), date == _value(response, "last-modified"))
    return F.coalesce(agrees, tag.isNull() & date.isNull())


def _merged(response: Column, revisit: Column) -> Column:
    fresh = F.filter(revisit, lambda f: f["name"].isin(*PERMITTED))
    names = F.transform(fresh, lambda f: f["name"])
    return F.concat(F.filter(response, lambda f: ~F.array_contains(names, f["name"])), fresh)


def resolve(records: DataFrame, slice_by: str = "hour") -> DataFrame:
    """One row per revisit: ``record_id, url, response_id, outcome, headers, payload_sha256, payload_chars``.

    ``records`` has ``record_id, record_type, url, captured_at, status, http_headers, payload``.
    Only responses of status 200 with a payload are full ones. Unresolved revisits keep their own headers.
    """
    full = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & F.col("payload").isNotNull()
        & F.col("captured_at").isNotNull()
    )
    revisit = (F.col("record_type") == "revisit") & (F.col("status") == 304)
    response = F.struct(
        F.col("captured_at").alias("at"),
        F.col("record_id").alias("id"),
        header_fields(F.col("http_headers")).alias("fields"),
        F.sha2("payload", 256).alias("sha256"),
        F.length("payload").cast("long").alias("chars"),
    )
    events = records.where(F.coalesce(full, F.lit(False)) | F.coalesce(revisit, F.lit(False))).select(
        "record_id",
        "url",
        "captured_at",
        # A capture without an address meets no other.
        F.coalesce(canonical_url(F.col("url")), F.concat(F.lit(" "), F.col("record_id").cast("string"))).alias("page"),
        F.date_trunc(slice_by, "captured_at").alias("slice"),
        header_fields(F.col("http_headers")).alias("fields"),
        F.when(full, response).alias("response"),
    )
    # Both looks back need the captures; payloads are read and hashed once.
    events = materialize(events, "captures")
    # Revisits sort before responses of the same time, so these don't count as earlier.
    inside = W.partitionBy("page", "slice").orderBy("captured_at", F.col("response").isNotNull(), "response.id")
    looked = events.withColumn(
        "near", F.last("response", ignorenulls=True).over(inside.rowsBetween(W.unboundedPreceding, -1))
    ).where(F.col("response").isNull())
    before = W.partitionBy("page").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    carried = (
        events.groupBy("page", "slice")
        .agg(F.max("response").alias("latest"))
        .withColumn("far", F.last("latest", ignorenulls=True).over(before))
        .drop("latest")
    )
    found = F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "far"))
    resolved = F.col("outcome") == RESOLVED
    return (
        looked.join(carried, ["page", "slice"], "left")
        .withColumn("found", found)
        .withColumn(
            "outcome",
            F.when(F.col("found").isNull(), NONE_EARLIER)
            .when(_same_page(F.col("fields"), F.col("found.fields")), RESOLVED)
            .otherwise(CHANGED),
        )
        .select(
            "record_id",
            "url",
            F.when(resolved, F.col("found.id")).alias("response_id"),
            "outcome",
            F.when(resolved, _merged(F.col("found.fields"), F.col("fields"))).otherwise(F.col("fields")).alias("headers"),
            F.when(resolved, F.col("found.sha256")).alias("payload_sha256"),
            F.when(resolved, F.col("found.chars")).alias("payload_chars"),
        )
    )
