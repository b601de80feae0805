"""Row security as a filter under any report, worked out by hand on a few rows."""

from claimlens.plans.reports import top_providers
from claimlens.plans.security_reports import star_for_user, user_report_pack

STAR = """provider_npi string, provider_name string, specialty string, state_abbr string, census_region string,
    entity_type string, total_medicare_payment decimal(22,2), total_services decimal(22,2)"""
# Users, providers and amounts are made up for the test.
ROWS = [
    ("1", "A", "X", "CA", "West", "Individual", 10, 1),
    ("2", "B", "X", "CA", "West", "Organization", 20, 2),
    ("3", "C", "Y", "NY", "Northeast", "Individual", 40, 4),
    ("4", "D", "Y", None, None, None, 80, 8),
]
REGIONS = [(" Ann@x ", "WEST"), ("ann@x", "west"), ("bob@x", "ALL"), ("eve@x", "Pacific"), (None, "West")]
ENTITIES = [("ann@x", "Individual"), ("cid@x", "organization ")]


def tables(spark):
    from decimal import Decimal

    rows = [(*r[:6], Decimal(r[6]), Decimal(r[7])) for r in ROWS]
    return (
        spark.createDataFrame(rows, STAR),
        spark.createDataFrame(REGIONS, "user_principal_name string, allowed_region string"),
        spark.createDataFrame(ENTITIES, "user_principal_name string, allowed_entity_type string"),
    )


def test_each_user_sees_only_granted_rows(spark):
    star, regions, entities = tables(spark)
    seen = {
        user: sorted(r.provider_npi for r in star_for_user(star, user, regions, entities).collect())
        for user in ["ANN@x", "bob@x", "cid@x", "eve@x", "nobody@x"]
    }
    assert seen == {"ANN@x": ["1"], "bob@x": ["1", "2", "3", "4"], "cid@x": ["2"], "eve@x": [], "nobody@x": []}


def test_pack_holds_what_the_report_shows_under_the_filter(spark):
    star, regions, entities = tables(spark)
    pack = user_report_pack(star, regions, entities).where("report = 'provider'").collect()
    assert {r.user_principal_name for r in pack} == {"ann@x", "bob@x", "cid@x"}
    for user in ["ann@x", "bob@x", "cid@x"]:
        alone = top_providers(star_for_user(star, user, regions, entities)).collect()
        expected = {(r.provider_npi, r["rank"], r.total_payment, r.provider_share) for r in alone}
        assert {(r.item, r["rank"], r.total_payment, r.payment_share) for r in pack if r.user_principal_name == user} == expected
