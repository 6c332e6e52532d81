"""Resolving "not modified" captures of a web archive to the response that they confirm.

When a crawler asks for a page again and the server answers 304, the archive stores a revisit record
without a body. It stands for the latest earlier full response of the same page, with the headers
that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a 304 never replaces them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")

RECORD_SCHEMA = "record_id string, url string, fetched_at timestamp, status int, headers array<struct<name:string,value:string>>, payload_digest string"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, default port, fragment or closing slash; host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\d*\.", ""), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), r"/+(?=\?|$)", ""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, without regard to case; null if there is none."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers, with those replaced that the update may set."""
    permitted = F.filter(update, lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(permitted, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), permitted)


def resolve(records: DataFrame, block: str = "day") -> DataFrame:
    """One row per revisit (status 304) of ``records``, which has the columns of ``RECORD_SCHEMA``.

    ``outcome`` is ``resolved``, ``validator_mismatch`` if the revisit names an ETag or Last-Modified
    that the response doesn't have, or ``no_response`` if there is no earlier status 200. Resolved rows
    have ``response_id``, the merged ``headers`` and the response's ``payload_digest``; for the others
    these are null. Only records strictly earlier count; of two at one time, that with the greater
    record id. Records without a URL or time resolve to ``no_response``. Of responses with the same record
    id, the latest counts; a revisit that is stored twice gives two rows. Other columns are left out.

    A page may hold a large share of all records. Its records are therefore cut into blocks of time:
    a window finds the latest response within a block, and a short table of the last response per
    block supplies those that have none.
    """
    rows = records.select(
        "record_id", "url", "fetched_at", "status", F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")).alias("headers"), "payload_digest",
        canonical_url(F.col("url")).alias("page"), F.date_trunc(block, "fetched_at").alias("block"),
    )
    response = F.struct("fetched_at", "record_id", "headers", "payload_digest")
    full = (F.col("status") == 200) & F.col("fetched_at").isNotNull()
    placed = F.col("page").isNotNull() & F.col("fetched_at").isNotNull()

    earlier = Window.partitionBy("page", "block").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    within = rows.where(placed & F.col("status").isin(200, 304)).withColumn("near", F.max(F.when(full, F.struct("fetched_at", "record_id"))).over(earlier))
    revisits = within.where("status = 304").unionByName(rows.where(~F.coalesce(placed, F.lit(False)) & (F.col("status") == 304)).withColumn("near", F.lit(None).cast("struct<fetched_at:timestamp,record_id:string>")))

    blocks = rows.where(placed).groupBy("page", "block").agg(F.max(F.when(full, F.struct("fetched_at", "record_id"))).alias("last"))
    before = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("page", "block", F.max("last").over(before).alias("carried"))

    chosen = revisits.join(carried, ["page", "block"], "left").withColumn("response_id", F.coalesce("near", "carried")["record_id"])
    stored = rows.where(full).groupBy(F.col("record_id").alias("response_id")).agg(F.max(response).alias("response"))
    found = chosen.join(stored, "response_id", "left")

    def same(name: str) -> Column:
        asked = F.regexp_replace(header(F.col("headers"), name), "^W/", "")
        return asked.isNull() | F.coalesce(asked == F.regexp_replace(header(F.col("response.headers"), name), "^W/", ""), F.lit(False))

    outcome = F.when(F.col("response").isNull(), "no_response").when(same("etag") & same("last-modified"), "resolved").otherwise("validator_mismatch")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "fetched_at", "outcome",
        F.when(resolved, F.col("response_id")).alias("response_id"),
        F.when(resolved, merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
        F.when(resolved, F.col("response.payload_digest")).alias("payload_digest"),
    )
