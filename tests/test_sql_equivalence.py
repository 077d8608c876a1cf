"""Every query with a DuckDB SQL statement returns the same rows as DuckDB on the same tables."""

import pytest
from shopflow.operators import ads as SD
from shopflow.plans import clicks_jobs as CJ
from tests.compare import assert_same, duck

# Low thresholds exercise the ban logic on small tables, where 100 clicks a day are rare.
BLACKLIST_CASES = {
    "click_blacklist": CJ.click_blacklist, "admitted_clicks": CJ.admitted_clicks,
    "user_ad_counts": CJ.user_ad_counts, "clean_city_ad_totals": CJ.clean_city_ad_totals,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("threshold", [2, 4])
@pytest.mark.parametrize("name", sorted(BLACKLIST_CASES))
def test_blacklist_thresholds(spark, tables, name, threshold):
    path, con = tables
    sql = getattr(SD, name.upper() + "_SQL").replace("WHERE n = 100", f"WHERE n = {threshold}")
    rows = BLACKLIST_CASES[name](spark, path, threshold=threshold).collect()
    assert_same(rows, con.execute(sql).fetchall(), f"{name}@{threshold}")
