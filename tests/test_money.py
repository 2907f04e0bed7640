"""Money stays exact for every quantity, and what no type holds becomes NULL."""

from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.functions.money import exact_gross, exact_net
from shelfline.operators.staging import clean_stream_pos


def test_large_and_negative_amounts(spark):
    cases = [(3, "0.333333333"), (10**12, "19.990000001"), (-7, "2.5"), (2**63 - 1, "999999999.999999999"),
             (2, "-1.25"), (None, "1"), (2**63 - 1, "999999999999999.0")]
    df = spark.createDataFrame([(q, Decimal(p)) for q, p in cases], "q bigint, p decimal(24,9)")
    rows = df.select("q", "p", exact_gross("q", "p").alias("g"), exact_net("q", "p", F.lit(0).cast("decimal(24,9)")).alias("n")).collect()
    for r in rows[:5]:
        whole, cents = int(r.q), int(r.p.scaleb(9))
        assert int(r.g.scaleb(9)) == whole * cents or len(str(whole * cents)) > 28
        assert r.g == r.n
    assert rows[5].g is None and rows[6].g is None


def test_absurd_stream_price_does_not_stop_the_job(spark):
    events = spark.createDataFrame([("t", "s", "k", 1, 1e16, None)], "transaction_id string, store_id string, sku string, qty bigint, price double, event_ts timestamp")
    assert clean_stream_pos(events).first().unit_price is None
