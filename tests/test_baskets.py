"""Products bought together, by hand."""

from __future__ import annotations

from shelfline.operators.baskets import basket_pairs


def test_pairs_by_hand(spark):
    # Made-up baskets: repeated lines, a basket of one product and a blank sku.
    lines = [("t1", "A"), ("t1", "B"), ("t1", "B"), ("t2", "B"), ("t2", "A"), ("t2", "C"),
             ("t3", "A"), ("t4", "C"), ("t4", ""), ("t5", "")]
    sales = spark.createDataFrame(lines, "transaction_id string, sku string")
    want = [("A", "B", 2, 3, 2, 2 * 4 / 6), ("A", "C", 1, 3, 2, 4 / 6), ("B", "C", 1, 2, 2, 1.0)]
    assert sorted(map(tuple, basket_pairs(sales).collect())) == want
    assert sorted(map(tuple, basket_pairs(sales.union(sales)).collect())) == want
    assert basket_pairs(sales.limit(0)).collect() == []
