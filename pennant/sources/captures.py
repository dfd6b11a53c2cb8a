"""The captured-response archive: validation, newest-per-URL and retention.

A capture is one fetched response (HTML page or JSON document) with its URL,
source, status and fetch time. Failed fetches are kept as data: they decide
which leagues must be quarantined during an ingest run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.columns import stable_key


def is_usable(status: Column | None = None, body: Column | None = None) -> Column:
    """Status 200 with a non-empty body."""
    status = F.col("status") if status is None else status
    body = F.col("body") if body is None else body
    return (status == 200) & body.isNotNull() & (F.length(body) > 0)


def scan_captures(captures: DataFrame) -> DataFrame:
    """Every capture with its URL key, body length and a usable flag.

    Nothing is dropped; ``usable`` splits good bodies from failed fetches so
    callers can route the latter to quarantine.
    """
    return captures.select(
        "capture_id", "url",
        stable_key(F.col("url")).alias("url_key"),
        "kind", "source", "status", "fetched_at",
        F.coalesce(is_usable(), F.lit(False)).alias("usable"),
        F.length("body").cast("bigint").alias("body_chars"),
    )


def usable_pages(captures: DataFrame, kind: str = "html") -> DataFrame:
    """Usable captures of one kind, body included."""
    return captures.filter((F.col("kind") == kind) & is_usable())


def latest_captures(captures: DataFrame) -> DataFrame:
    """Newest capture per (url, kind): greatest fetched_at, then capture_id.

    ``max_by`` is a partial aggregate, so even a URL that holds a large share
    of all captures is reduced map-side before the shuffle.
    """
    newest = F.max_by(
        F.struct("capture_id", "status", "fetched_at", "source"),
        F.struct("fetched_at", "capture_id"))
    return (captures.groupBy("url", "kind").agg(newest.alias("c"))
            .select("url", "kind", stable_key(F.col("url")).alias("url_key"),
                    "c.capture_id", "c.status", "c.fetched_at", "c.source"))


def expire_captures(captures: DataFrame, as_of: dt.datetime, days: int = 30) -> tuple[DataFrame, DataFrame]:
    """Split the archive at ``as_of - days``: (retained captures, counts per kind).

    A capture strictly older than the cutoff expires. The counts cover every
    capture, repeats included.
    """
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")
    old = F.col("fetched_at") < cutoff
    counts = captures.groupBy("kind").agg(
        F.count_if(~old).cast("bigint").alias("kept"),
        F.count_if(old).cast("bigint").alias("expired"))
    return captures.filter(~old), counts


# Hosts of the four sites, for naming the source of a cached response.
SOURCE_HOSTS = {
    "www.gridiron-bc.test": "bc_football",
    "www.hoops-bc.test": "bc_basketball",
    "www.rinkhs-ns.test": "hmhshl",
    "www.ligue-stats-qc.test": "rseq",
    "api.ligue-stats-qc.test": "rseq",
}


def read_response_cache(spark, path: str, hosts: dict[str, str] | None = None) -> DataFrame:
    """A folder of cached responses as a captures table.

    The folder holds one file per URL named by the SHA-1 of the URL, with the
    extension ``html`` or ``json``, and beside it ``<sha1>.meta.json`` holding
    ``{"url": ...}``. Only successful responses are cached, so status is 200;
    the file's modification time is the fetch time. ``hosts`` maps a URL's host
    to its source name (the known sites by default; others get NULL).
    """
    hosts = SOURCE_HOSTS if hosts is None else hosts
    name = F.col("_metadata.file_name")
    bodies = (spark.read.text(path, wholetext=True)
              .select(F.col("value").alias("body"), name.alias("file"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"))
              .filter(F.col("file").rlike(r"\.(html|json)$") & ~F.col("file").endswith(".meta.json"))
              .select("body", "fetched_at",
                      F.regexp_extract("file", r"^(.*)\.(html|json)$", 1).alias("key"),
                      F.regexp_extract("file", r"\.(html|json)$", 1).alias("kind")))
    sidecars = (spark.read.text(path, wholetext=True, pathGlobFilter="*.meta.json")
                .select(F.col("value"), name.alias("file"))
                .select(F.regexp_extract("file", r"^(.*)\.meta\.json$", 1).alias("key"),
                        F.from_json("value", "struct<url:string>")["url"].alias("url")))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    source = F.lit(None).cast("string")
    for h, s in hosts.items():
        source = F.when(host == h, F.lit(s)).otherwise(source)
    return (bodies.join(sidecars, "key", "left")
            .select(F.xxhash64("key", "kind").alias("capture_id"), "url", "kind",
                    source.alias("source"), F.lit(200).alias("status"), "fetched_at", "body"))
