"""Landing pages, payback, audiences and past versions.  All rows built here are made up."""

import pytest

from clickpath.operators.history import as_known_at, version_history
from clickpath.plans import growth
from tests.compare import assert_same, duckdb_frame
from tests.frames import feed

CASES = {
    "landing_page_performance": (growth.landing_page_performance, growth.LANDING_PAGES_SQL),
    "acquisition_payback": (growth.acquisition_payback, growth.PAYBACK_SQL),
    "abandoned_cart_audience": (growth.abandoned_cart_audience, growth.ABANDONED_CARTS_SQL),
    "conversion_history": (growth.conversion_history, growth.CONVERSION_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, odd_untied, name):
    job, sql = CASES[name]
    for folder in (sf001, odd_untied):
        assert_same(job(spark, folder), duckdb_frame(folder, sql))


def test_versions_skip_repeats_and_keep_values_that_return(spark):
    def row(key, loaded, value, products=None):
        return dict(conversion_id=key, loaded_at=loaded, conversion_value=value, product_ids=products)

    rows = feed(spark, "conversions", [
        row("a", None, 1), row("a", "2024-01-01 00:00:00", 1), row("a", "2024-01-02 00:00:00", 2),
        row("a", "2024-01-03 00:00:00", 1), row("a", "2024-01-03 00:00:00", 1),
        row("b", "2024-01-01 00:00:00", 5), row("b", "2024-01-02 00:00:00", 5, []), row("b", "2024-01-04 00:00:00", 5, [])])
    history = version_history(rows, "conversion_id")
    spans = sorted((r.conversion_id, float(r.conversion_value), r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day)
                   for r in history.filter("conversion_id = 'a'").collect() if r.valid_from)
    assert spans == [("a", 1.0, 3, None), ("a", 2.0, 2, 3)]
    assert history.filter("conversion_id = 'a' and valid_from is null and day(valid_to) = 2").count() == 1
    assert history.filter("conversion_id = 'b'").count() == 2  # no list is not an empty list
    known = {r.conversion_id: float(r.conversion_value) for r in as_known_at(history, "2023-12-31 00:00:00").collect()}
    assert known == {"a": 1.0}
