"""Grid queries read the facts once: their result comes from stored cells."""

import pytest

from mandi.plans import exploration, warehouse


@pytest.mark.parametrize("name", ["payment_evolution", "product_trend", "category_brand", "category_brand_top10"])
def test_grids_read_stored_cells_only(spark, tiny_dir, name):
    files = getattr(exploration, name)(spark, tiny_dir).inputFiles()
    assert files and all("grid-cells" in path for path in files)


@pytest.mark.parametrize("name", ["build_time_dimension", "customers_dim"])
def test_dimensions_need_no_medians(spark, tiny_dir, monkeypatch, name):
    def unwanted(*_, **__):
        raise AssertionError("a median was searched for")

    monkeypatch.setattr("mandi.operators.pipeline.median_row", unwanted)
    monkeypatch.setattr("mandi.operators.pipeline.correct_decimal_shift", unwanted)
    assert getattr(warehouse, name)(spark, tiny_dir).count() > 0
