"""Pages at any offset equal slices of the sorted rows."""

import pytest
from pyspark.sql import functions as F

from oddsboard.operators.views import far_page, sort_ranges


def test_pages_equal_slices_of_sorted_rows(spark):
    # Most rows share one value, one value is missing, and one row is repeated.
    rows = [(1.0 if k % 3 else float(k), f"p{k:03}") for k in range(300)] + [(None, "none"), (7.5, "twice"), (7.5, "twice")]
    order = [F.col("value").desc_nulls_last(), F.col("name").asc()]
    ranges = sort_ranges(spark.createDataFrame(rows, "value double, name string"), order)
    assert ranges.select("_range").distinct().count() > 4
    want = [(i, *r) for i, r in enumerate(sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1])), 1)]
    for offset, n in ((0, 10), (95, 120), (298, 10), (303, 5), (40, 0)):
        assert [tuple(r) for r in far_page(ranges, order, offset, n).orderBy("row_no").collect()] == want[offset:offset + n]
    with pytest.raises(ValueError):
        far_page(ranges, order, -1)
