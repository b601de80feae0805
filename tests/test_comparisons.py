"""The dashboard's cells against exact figures, and small made-up logs against plain counts."""

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.plans.comparisons import SLICERS, cube_cells, dashboard_cube, selection
from claimlens.plans.published import published_marts


def test_cube_answers_every_selection(spark, sf0001):
    star = published_marts(spark, sf0001).star().withColumn("data_year", F.col("data_year").cast("string")).cache()
    cells = cube_cells(star).cache()
    cube = {tuple(r[c] for c in SLICERS): r for r in dashboard_cube(cells).collect()}
    rows = star.select(*SLICERS, "provider_npi", "total_medicare_payment").collect()
    exact = {}
    for r in rows:
        for key in itertools.product(*[(r[c], "All") for c in SLICERS]):
            pay, providers = exact.setdefault(key, [Decimal(0), set()])
            providers.add(r.provider_npi)
            exact[key][0] = pay + (r.total_medicare_payment or 0)
    assert set(cube) == set(exact)
    for key, (pay, providers) in exact.items():
        assert (cube[key].total_payment or 0) == pay
        assert abs(cube[key].total_providers - len(providers)) <= -(-len(providers) // 20), key
    some = {"census_region": ["South", "West", None], "data_year": ["2022", "2023"]}
    found = selection(cells, **some).first()
    wanted = [r for r in rows if r.census_region in some["census_region"] and r.data_year in some["data_year"]]
    assert found.total_payment == sum(r.total_medicare_payment or 0 for r in wanted)
    assert abs(found.total_providers / len({r.provider_npi for r in wanted}) - 1) <= 0.05
    assert selection(cells, data_year=["1900"]).first().total_providers == 0
