"""Lost energy, mended keys, public figures and hourly load on small hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from meterflow.operators import enrich, load_shape, losses, release
from meterflow.plans.findings import publish_usage_job

MONTHLY = "account_id string, Year_Month string, sum_kwh double, sum_Extrapolated_value double"
SALES = "NAICS string, countyCode string, q_yearmonth string, sum_qfer_kwh double"


@pytest.fixture(scope="module")
def lookups(spark):
    naics = [("1100", "Farms", "Agriculture", "c", "n"), ("2200", "Shops", "Retail", "c", "n")]
    zips = [("90001", "Kern", "North"), ("90002", "LAKE", "South"), ("90003", "Clark", "East"), ("90004", "Nowhere", "East")]
    counties = [("Kern", "6029.0", "California"), ("Lake", "06033", "California"), ("Clark", "3203", "Nevada")]
    return (
        spark.createDataFrame(naics, "naics string, naics_description string, major_sector string, naics_category string, naics_ab1 string"),
        spark.createDataFrame(zips, "zip string, county string, electric_utility_service_area string"),
        spark.createDataFrame(counties, "county_name string, fips_county string, state string"),
    )


def customers(spark, rows):
    return spark.createDataFrame(rows, "account_id string, service_address string, naics string")


def test_each_account_month_ends_at_the_step_that_it_reached(spark, lookups):
    cis = customers(
        spark,
        [
            ("a", "1 Road, CA 90001", "1100"),
            ("a", "1 Road, CA 90001", "1100"),
            ("b", "1 Road, CA 90001", "2200"),
            ("c", "1 Road, CA 90001", "9999"),
            ("c", "1 Road, CA 90003", "1100"),
            ("d", "1 Road, CA 90004", "1100"),
            ("e", None, "1100"),
        ],
    )
    monthly = spark.createDataFrame([(a, "1801", 1.0, None) for a in ["a", "b", "c", "d", "e", "f", None]] + [("a", "1802", None, None)], MONTHLY)
    sales = spark.createDataFrame([("1100", "6029", "1801", 5.0)], SALES)
    found = losses.energy_lost_by_step(monthly, enrich.enriched_customers(cis, *lookups), sales, cis, *lookups)
    assert {tuple(r) for r in found.collect()} == {
        ("1801", "reconciled", 1, 1.0),
        ("1801", "no_reported_sales", 1, 1.0),
        ("1801", "not_california", 1, 1.0),
        ("1801", "no_county", 1, 1.0),
        ("1801", "no_zip", 1, 1.0),
        ("1801", "no_customer", 2, 2.0),
        ("1802", "no_reported_sales", 1, None),
    }


def test_lost_usage_is_found_by_mended_keys(spark, lookups):
    cis = customers(
        spark,
        [
            ("0000000001", "12345 Road, Ca 90002-1234", " 1100.0"),
            ("0000000002", "1 Road, CA 90001", "1100"),
            ("12345678901", "1 Road 90001 ", "2200 "),
            (" ", "1 Road, CA 90001", "1100"),
            ("3", "1 Road, CA 900011", "1100"),
        ],
    )
    accounts = ["1 ", "0000000002", "12345678901 ", "", "0000000003", None]
    monthly = spark.createDataFrame([(a, "1801", 1.0, None) for a in accounts], MONTHLY)
    found = losses.recover_lost_usage(monthly, enrich.enriched_customers(cis, *lookups), cis, *lookups)
    assert {tuple(r) for r in found.collect()} == {
        ("1 ", "1801", "0000000001", "1100", "90002", "Lake", "6033", 1.0),
        ("12345678901 ", "1801", "12345678901", "2200", "90001", "Kern", "6029", 1.0),
    }


def test_pairs_of_keys_leave_out_months_of_one_side(spark):
    usage = spark.createDataFrame(
        [("a", "1801", "1100", "6029", 4.0), ("a", "1801", "1100", "6029", 4.0), ("b", "1801", None, "6029", 1.0), ("a", "1802", "1100", "6029", 9.0)],
        "account_id string, Year_Month string, naics_cis string, fips_county string, sum_kwh double",
    )
    sales = spark.createDataFrame(
        [("1100", "6033", "1801", 2.0), ("1100", None, "1801", 2.0), (None, "6029", "1801", 0.0), ("1100", "6029", "1803", 7.0)], SALES
    )
    found = losses.reconciliation_by_key_pair(usage, sales)
    assert {tuple(r) for r in found.collect()} == {
        ("month_industry", "1801", "1100", None, 8.0, 1, 4.0, 2.0),
        ("month_county", "1801", None, "6029", 9.0, 2, 0.0, None),
    }


def released(spark, groups, **options):
    """The release of one month; ``groups`` has county, sector and the energy of each account."""
    accounts = [(f"{place}-{n}", county, sector, kwh) for place, (county, sector, energy) in enumerate(groups) for n, kwh in enumerate(energy)]
    enriched = spark.createDataFrame([a[:3] for a in accounts] * 2, "account_id string, county string, major_sector string")
    monthly = spark.createDataFrame([(a[0], "1801", a[3], None) for a in accounts], MONTHLY)
    return {tuple(r)[1:] for r in release.public_usage_release(enriched, monthly, **options).collect()}


def test_small_groups_are_pooled_until_they_are_safe(spark):
    got = released(
        spark,
        [
            ("Kern", "Retail", [1.0] * 5),
            ("Kern", "Farms", [1.0] * 3),
            ("Kern", None, [2.0, -2.0]),
            ("Lake", "Retail", [1.0] * 5 + [9.0]),
            ("Yolo", "Retail", [3.0, 3.0, None]),
        ],
    )
    assert got == {("sector", "Kern", "Retail", 5, 5.0), ("county", "Kern", None, 5, 3.0), ("state", None, None, 8, 20.0)}


def test_what_stays_unsafe_shows_no_figures(spark):
    assert released(spark, [("Kern", "Retail", [1.0] * 4)]) == {("state", None, None, None, None)}
    assert released(spark, [("Kern", "Retail", [1.0] * 4)], min_accounts=4) == {("sector", "Kern", "Retail", 4, 4.0)}


def test_the_release_stays_out_of_the_confidential_folder():
    with pytest.raises(ValueError):
        publish_usage_job({}, "/reports/public.tsv", "/reports/")


def test_hourly_load_follows_the_profile_and_adds_up_to_the_sales(spark, lookups):
    holidays = spark.createDataFrame([(dt.date(2018, 1, 1),)], "date date")
    # Workdays use three times as much at noon; other days are flat.
    days = [(dt.datetime(2018, 1, 3), lambda hour: 3.0 if hour == 12 else 1.0), (dt.datetime(2018, 1, 1), lambda hour: 1.0)]
    readings = [("a", day + dt.timedelta(hours=h), kwh(h)) for day, kwh in days for h in range(24)]
    readings = spark.createDataFrame(readings + [("b", days[0][0], 1.0)], "account_id string, ts timestamp_ntz, kwh double")
    cis = customers(spark, [("a", None, "1100"), ("a", None, "1100"), ("b", None, "2200")])
    sectors = load_shape.code_sectors(lookups[0])
    profiles = load_shape.sector_profiles(readings, cis, sectors, holidays)
    sales = [(1, "A", "2018", "1", "1100", 790.0), (2, "A", "2018", "13", "1100", 5.0), (3, "A", "2018", "1", "2200", 6.0), (4, "B", "2018", "1", "x", 7.0)]
    sales = spark.createDataFrame(sales, "line_id long, utility string, year string, month string, NAICS string, kwh double")
    rows = load_shape.hourly_load_estimate(sales, sectors, profiles, holidays).collect()
    whole = {(r.utility, r.major_sector, r.q_yearmonth, r.load_kwh) for r in rows if r.hour is None}
    assert whole == {("A", "Agriculture", "1813", 5.0), ("A", "Retail", "1801", 6.0), ("B", None, "1801", 7.0)}
    # 744 hours, and two more at noon of each of the 22 workdays left by the holiday.
    load = {r.hour: r.load_kwh for r in rows if r.hour is not None}
    assert len(load) == 744 and sum(load.values()) == pytest.approx(790.0)
    assert load[dt.datetime(2018, 1, 2, 12)] == pytest.approx(3 * 790 / 788)
    assert load[dt.datetime(2018, 1, 1, 12)] == pytest.approx(790 / 788)
