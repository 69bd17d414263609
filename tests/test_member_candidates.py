"""Tests that prefiltering candidate rows leaves the customer and product dimensions unchanged."""

from orderstar.star import dimensions
from tests.support import LARGE_DATA_CONF, frame, settings, collect_sorted_rows, staged


def test_small_candidate_set_includes_first_row_per_member(spark):
    rows = [
        staged(
            n,
            customer_id=n % 5,
            product_card_id=n % 7,
            customer_city=name,
            product_name=name,
        )
        for n, name in enumerate(map(str, range(300)))
    ]
    rows[100]["order_item_id"] = rows[135]["order_item_id"] = None
    rows[201]["order_item_id"] = rows[236]["order_item_id"] = -1
    rows[2]["customer_id"] = rows[3]["product_card_id"] = None
    staging_df = frame(spark, [*rows, rows[4]])
    with settings(spark, LARGE_DATA_CONF):
        candidates_df = dimensions.select_member_candidates(staging_df)
    assert candidates_df.count() < 30
    for build_dim in (dimensions.dim_customer, dimensions.dim_product):
        assert collect_sorted_rows(build_dim(candidates_df)) == collect_sorted_rows(
            build_dim(staging_df)
        )
