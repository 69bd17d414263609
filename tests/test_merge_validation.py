"""Tests that a merge too large to broadcast is validated without joining its order lines."""

import pytest

from orderstar.plans import star_load
from orderstar.quality.constraints import ConstraintViolation, require_valid
from tests.support import LARGE_DATA_CONF, frame, get_physical_plan, settings, staged


def test_reports_foreign_key_violation_only_for_missing_customer(
    spark, warehouse, monkeypatch
):
    def require_valid_without_join(snapshot, tables, parts):
        assert "Join" not in get_physical_plan(parts["fact_orders"])
        require_valid(snapshot, tables, parts)

    with warehouse.update() as update:
        star_load.build_star(update, frame(spark, [staged(5)]))
    monkeypatch.setattr(star_load, "require_valid", require_valid_without_join)
    monkeypatch.setattr(star_load, "_merge_members", lambda *_: None)
    batch_df = frame(spark, [staged(1, customer_id=7), staged(9, customer_id=7)])
    with pytest.raises(ConstraintViolation) as exc_info:
        with settings(spark, LARGE_DATA_CONF), warehouse.update() as update:
            star_load.merge_batch(update, batch_df)
    assert exc_info.value.violations == {("fact_orders", "foreign key customer"): 1}
