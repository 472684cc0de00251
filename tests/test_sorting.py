"""Total-order sort, checksums and order validation against brute force."""

import os
import zlib
from collections import Counter

from pyspark.sql import functions as F

from rainline.operators import sorting
from rainline.plans import sort_jobs


def crc_total(rows) -> int:
    return sum(zlib.crc32(bytes(r.key) + bytes(r.value)) for r in rows)


def test_checksum_matches_zlib_and_ignores_order(spark, sf001):
    records = sort_jobs.sort_records(spark, sf001)
    rows = records.collect()
    got = sorting.table_checksum(records).collect()[0]
    assert got.rows == len(rows) and int(got.checksum) == crc_total(rows)
    shuffled = sorting.table_checksum(records.repartition(7).orderBy(F.rand(3))).collect()[0]
    assert shuffled.checksum == got.checksum
    changed = records.withColumn("value", F.when(F.col("row_id") == 0, F.lit(b"x" * 90)).otherwise(F.col("value")))
    assert sorting.table_checksum(changed).collect()[0].checksum != got.checksum


def test_total_order_sort_parts_are_globally_ordered(spark, sf001):
    out = sort_jobs.total_order_sort(spark, sf001, partitions=5).collect()
    source = sort_jobs.sort_records(spark, sf001).collect()
    assert sorted(r.row_id for r in out) == sorted(r.row_id for r in source)
    ordered = sorted(out, key=lambda r: (r.part, r.part_row))
    keys = [bytes(r.key) for r in ordered]
    assert keys == sorted(keys)
    for part in {r.part for r in out}:
        idx = sorted(r.part_row for r in out if r.part == part)
        assert idx == list(range(len(idx)))


def test_sort_validate_records_report(spark, sf001):
    report = sort_jobs.sort_validate_records(spark, sf001, partitions=4).collect()[0]
    rows = sort_jobs.sort_records(spark, sf001).collect()
    assert report.rows == len(rows)
    assert int(report.input_checksum) == int(report.output_checksum) == crc_total(rows)
    assert report.violations == 0


def brute_violations(rows):
    files = {}
    for r in rows:
        files.setdefault(r.file_name, []).append(r)
    out, prev_last = set(), None
    for name in sorted(files):
        fr = sorted(files[name], key=lambda r: r.row_index)
        for a, b in zip(fr, fr[1:]):
            if bytes(b.key) < bytes(a.key):
                out.add(("within", name, b.row_index))
        if prev_last is not None and bytes(fr[0].key) < prev_last:
            out.add(("across", name, fr[0].row_index))
        prev_last = bytes(fr[-1].key)
    return out


def test_validate_sorted_matches_brute_force(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        runs = spark.read.parquet(os.path.join(tables, "sorted_runs.parquet"))
        got = {(r.kind, r.file_name, r.row_index) for r in sorting.validate_sorted(runs, bucket_rows=64).collect()}
        assert got == brute_violations(runs.collect())


def test_unsigned_bytes_and_empty_parts(spark):
    rows = [(1, bytes([0x80]) + b"\x00" * 9, b"v" * 90), (2, bytes([0x7F]) + b"\x00" * 9, b"v" * 90),
            (3, bytes([0xFF]) * 10, b"v" * 90), (4, bytes([0x7F]) + b"\x00" * 9, b"w" * 90)]
    df = spark.createDataFrame(rows, "row_id bigint, key binary, value binary")
    out = sorting.total_order_sort(df, 6).collect()
    keys = [bytes(r.key) for r in sorted(out, key=lambda r: (r.part, r.part_row))]
    assert keys == sorted(bytes(r[1]) for r in rows)


def test_copies_of_one_key_are_spread_over_parts(spark):
    df = spark.range(4000).selectExpr("id row_id", "cast(if(id % 4 = 0, concat('k', id), 'same') as binary) key", "binary('v') value")
    out = sorted(sorting.total_order_sort(df, 8).collect(), key=lambda r: (r.part, r.part_row))
    keys = [bytes(r.key) for r in out]
    assert keys == sorted(keys) and sorted(r.row_id for r in out) == list(range(4000))
    assert max(Counter(r.part for r in out).values()) < 1000


def test_generated_records_do_not_depend_on_partitions(spark):
    a = {r.row_id: (bytes(r.key), bytes(r.value)) for r in sorting.generate_records(spark, 500, 3, 7).collect()}
    b = {r.row_id: (bytes(r.key), bytes(r.value)) for r in sorting.generate_records(spark, 500, 11, 7).collect()}
    assert a == b and len(a) == 500
    assert all(len(k) == 10 and len(v) == 90 and v.endswith(b"\r\n") for k, v in a.values())
    assert len({k[0] for k, _ in a.values()}) > 200


def test_key_duplicates(spark, sf001):
    rows = sort_jobs.sort_records(spark, sf001).collect()
    want = {}
    for r in rows:
        c, first = want.get(bytes(r.key), (0, r.row_id))
        want[bytes(r.key)] = (c + 1, min(first, r.row_id))
    want = {k: v for k, v in want.items() if v[0] >= 2}
    got = {bytes(r.key): (r.copies, r.first_row_id) for r in sort_jobs.sort_key_duplicates(spark, sf001).collect()}
    assert got == want
