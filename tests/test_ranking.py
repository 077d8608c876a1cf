"""Ranking of provinces that are too large for one task."""

import pytest

from shopflow.operators import ads
from shopflow.plans import clicks_jobs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranks_over_many_tasks(spark, data_root, folder):
    clicks = clicks_jobs.CK.parse_click_log(clicks_jobs.log_lines(spark, f"{data_root}/{folder}"))
    got = ads.area_ad_ranking(clicks, max_rows=3)
    want = duck(f"{data_root}/{folder}").execute(ads.AREA_AD_RANKING_SQL).fetchall()
    assert_same(got.collect(), want, "ranking")
