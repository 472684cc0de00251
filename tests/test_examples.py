"""Word statistics, page views and the secondary sort against reference SQL."""

import pytest

from rainline.plans import examples
from tests.compare import assert_same, duck

CASES = [
    (examples.word_mean_length, examples.WORD_MEAN_LENGTH_SQL),
    (examples.word_median_length, examples.WORD_MEDIAN_LENGTH_SQL),
    (examples.word_length_stddev, examples.WORD_LENGTH_STDDEV_SQL),
    (examples.page_view_counts, examples.PAGE_VIEW_COUNTS_SQL),
    (examples.secondary_sort_example, examples.SECONDARY_SORT_EXAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    con = duck(sf001)
    for t in ("documents", "events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    assert_same(query(spark, sf001), con, sql)
