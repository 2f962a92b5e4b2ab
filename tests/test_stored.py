"""Later jobs find what earlier ones stored."""

from __future__ import annotations

import pytest

from shopwright.jobs import quality, star
from tests.conftest import data_dir


def test_the_stored_star_and_the_cleaned_tables_are_found_again(spark):
    root = data_dir("sf0.001")
    built = {r.star_table: r.row_count for r in star.build_star_schema(spark, root).collect()}
    found = star.current_star(spark, root)
    assert built == {name: found.table(name).count() for name in built}
    quality.clean_sources(spark, root)
    assert "recomputed_total" in quality.cleaned_table(spark, root, "shop_orders").columns
    assert star.current_star(spark, f"{root}/other") is None
    with pytest.raises(FileNotFoundError):
        quality.cleaned_table(spark, f"{root}/other", "shop_orders")
