"""Joined reports agree with their SQL restatement; a large basket is paired in parts."""

import os

import pytest

from eventide.operators import insights as N
from eventide.plans import insights as P
from tests.compare import assert_same, duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["order_price_audit", "also_bought_products", "campaign_conversion_credit", "result_latency_report"])
def test_matches_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    assert_same(getattr(P, name)(spark, base), duck_connection(base), getattr(P, f"{name.upper()}_SQL"))


def test_large_baskets_keep_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(N, "BASKET_PART", 3)
    rows = [("placed", "u", f"p{i}") for i in range(9)] + [("placed", "v", "p1"), ("placed", "v", "p2"), ("placed", "v", "p2")]
    found = N.bought_together(spark.createDataFrame(rows, "status string, user_id string, product_id string")).collect()
    assert len(found) == 9 * 8
    assert {(r.other_product_id, r.buyers, r.share) for r in found if r.product_id == "p1" and r.rank == 1} == {("p2", 2, 1.0)}
