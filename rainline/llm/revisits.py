"""Resolving "not modified" captures of a web archive.

A crawler that gets a 304 answer stores no page, only a revisit record. What
the page was then is in the latest earlier full response for the same address,
brought up to date with the headers that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainline.session import scratch_dir

#: Headers of a 304 answer that replace those of the stored response.
UPDATED_BY_304 = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that don't change the page.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"
_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, port 80 or 443, fragment, final slash and tracking parameters.

    The host is lower-cased and the parameters are sorted. NULL stays NULL.
    """
    part = lambda group: F.regexp_extract(F.trim(url), r"^(?i:https?://)?(?i:www\.)?([^/?#:]*)(?::(?:80|443)(?=[/?#]|$))?([^?#]*)(?:\?([^#]*))?", group)
    parameters = F.array_sort(F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise(F.lit(""))
    return F.concat(F.lower(part(1)), F.regexp_replace(part(2), "/+$", ""), query)


def _merged(stored: Column, update: Column) -> Column:
    """The stored headers, with those a 304 answer may change taken from it; names compare without case."""
    empty = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    stored, update = F.coalesce(stored, empty), F.coalesce(update, empty)
    new = F.map_filter(update, lambda k, v: F.lower(k).isin(*UPDATED_BY_304) & v.isNotNull())
    names = F.transform(F.map_keys(new), lambda k: F.lower(k))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.array_contains(names, F.lower(k))), new)


def _outcome(revisit: str, response: str) -> Column:
    """Whether the validators both records have agree: the entity tag first, else the time of the last change."""
    tag = lambda record: F.regexp_replace(F.col(f"{record}.etag"), "^W/", "")
    by_tag = tag(revisit) == tag(response)
    by_time = F.col(f"{revisit}.last_modified") == F.col(f"{response}.last_modified")
    same = F.coalesce(by_tag, by_time)
    return (F.when(F.col(response).isNull(), "no earlier response").when(same.isNull(), "no validator")
            .when(same, "resolved").otherwise("changed"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match every revisit record with the latest earlier full response for its canonical URL.

    ``records`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at``, ``status``, ``etag``,
    ``last_modified`` (text), ``headers`` (map) and ``payload_digest``; other
    columns are ignored. Full responses are those with status 200.

    Returns for each revisit ``record_id``, ``canonical_url``, ``captured_at``,
    ``outcome``, ``response_id``, ``payload_digest`` and ``headers``. Only the
    outcomes ``resolved`` and ``no validator`` carry a digest and merged
    headers; after ``changed`` the stored page is not what the server confirmed.
    A response captured in the same instant is not earlier; of several in one
    instant the greatest id counts. A NULL URL or time matches nothing.

    Records are sorted by URL and time over all tasks and written below
    ``spark.checkpoint.dir``, so a URL with any share of the records spreads
    over many. The last response of each part is then carried into the next.
    """
    spark = records.sparkSession
    path = scratch_dir(spark, "sorted-captures")
    full = (F.col("record_type") == "response") & (F.col("status") == 200) & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    record = F.struct("record_id", "etag", "last_modified", "headers", "payload_digest")
    (records.where(full | (F.col("record_type") == "revisit"))
     .select(canonical_url(F.col("url")).alias("canonical_url"), "captured_at", F.coalesce(full, F.lit(False)).alias("is_full"), record.alias("record"))
     .orderBy(F.col("canonical_url").asc_nulls_first(), "captured_at", "is_full", "record.record_id", F.monotonically_increasing_id())
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("row", _PART_SHIFT))

    response = F.when(F.col("is_full"), F.struct("canonical_url", "captured_at", "record"))
    last = rows.groupBy("part").agg(F.max_by(F.struct("canonical_url", "record"), F.when(F.col("is_full"), F.col("row"))).alias("last"))
    # One row for each part: a part without a response hands on what it was given.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("near", F.last(response, ignorenulls=True).over(within)).where(~F.col("is_full"))
             .join(F.broadcast(carried), "part"))
    of_url = lambda c: F.when(F.col(f"{c}.canonical_url") == F.col("canonical_url"), F.col(f"{c}.record"))
    matched = (found.withColumn("response", F.when(F.col("captured_at").isNotNull(), F.coalesce(of_url("near"), of_url("carried"))))
               .withColumn("outcome", _outcome("record", "response")))
    usable = F.col("outcome").isin("resolved", "no validator")
    return matched.select(
        "record.record_id", "canonical_url", "captured_at", "outcome", F.col("response.record_id").alias("response_id"),
        F.when(usable, F.col("response.payload_digest")).alias("payload_digest"),
        F.when(usable, _merged(F.col("response.headers"), F.col("record.headers"))).alias("headers"))
