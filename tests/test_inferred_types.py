"""Column types found from landed files."""

from __future__ import annotations

import datetime as dt

from shelfline.session import configure
from shelfline.sources.inferred_types import landing_types
from shelfline.sources.landing import write_landing_day


def test_types_follow_the_contents_of_each_file(spark, scratch):
    configure(spark)
    # Made-up fields; the second day has another layout.
    first = [("1", "1", "2024-02-29", "2024-03-01T10:00:00.000000Z", "TRUE", " 1", None, "x\ny", "7\n"),
             ("-7", "2.50", None, "2024-03-01T10:00:00Z", "false", "2", "", "1", "7")]
    write_landing_day(spark.createDataFrame(first, "a string, b string, c string, d string, e string, "
                                                   "f string, g string, h string, i string"),
                      scratch, "sales", "2024-03-01")
    second = [("9223372036854775808", "2024-02-30"), ("1", "2024-02-01")]
    write_landing_day(spark.createDataFrame(second, "a string, z string"), scratch, "sales", "2024-03-02")
    found = {(r.file_date, r.column_name): r.inferred_type
             for r in landing_types(spark, scratch, "sales", ["2024-03-01", "2024-03-02"]).collect()}
    kinds = ["bigint", "double", "date", "timestamp", "boolean", "string", "string", "string", "string"]
    want = {(dt.date(2024, 3, 1), c): k for c, k in zip("abcdefghi", kinds, strict=True)}
    assert found == want | {(dt.date(2024, 3, 2), "a"): "double", (dt.date(2024, 3, 2), "z"): "string"}
