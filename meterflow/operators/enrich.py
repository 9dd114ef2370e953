"""Customer enrichment: industry, ZIP, county, county code and service area.

All lookups are inner equi-joins on exact text, as the reports require:
customers without a match vanish and a key listed twice in a lookup doubles
the customer's rows. The lookups are bounded by code spaces (industry codes,
ZIP codes, counties), so the planner broadcasts them when their measured size
is under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import county_code, extract_zip

NAICS_ATTRS = ["naics_description", "major_sector", "naics_category", "naics_ab1"]
ENRICHED_COLUMNS = [
    "account_id",
    "naics_cis",
    "zip",
    "service_address",
    *NAICS_ATTRS,
    "county",
    "electric_utility_service_area",
    "fips_county",
    "state",
]


def customer_zip(customers: DataFrame) -> DataFrame:
    """``account_id, service_address, zip`` for every customer row."""
    return customers.select("account_id", "service_address", extract_zip("service_address").alias("zip"))


def customers_with_industry(customers: DataFrame, naics: DataFrame) -> DataFrame:
    """Customers whose code matches the industry lookup, with its descriptions."""
    lookup = naics.select(F.col("naics").alias("naics_cis"), *NAICS_ATTRS)
    cis = customers.select("account_id", "service_address", F.col("naics").alias("naics_cis"))
    return cis.join(lookup, "naics_cis").select("account_id", "service_address", "naics_cis", *NAICS_ATTRS)


def customers_with_zip_area(customers: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Customers whose address ZIP is in the ZIP lookup, with county and service area."""
    z = customer_zip(customers)
    return z.join(zip_areas.select("zip", "county", "electric_utility_service_area"), "zip").select(
        "account_id", "zip", "county", "electric_utility_service_area"
    )


def _counties(counties: DataFrame) -> DataFrame:
    return counties.select(
        F.col("county_name").alias("county"), county_code("fips_county").alias("fips_county"), "state"
    )


def customers_with_county(customers: DataFrame, zip_areas: DataFrame, counties: DataFrame) -> DataFrame:
    """Customers with county code and state, one row per state sharing the county name."""
    return customers_with_zip_area(customers, zip_areas).join(_counties(counties), "county").select(
        "account_id", "zip", "county", "fips_county", "state"
    )


def enriched_customers(
    customers: DataFrame, naics: DataFrame, zip_areas: DataFrame, counties: DataFrame, state: str = "California"
) -> DataFrame:
    """Customers with validated industry, ZIP, county, county code and service area in ``state``."""
    industry = customers_with_industry(customers, naics).withColumn("zip", extract_zip("service_address"))
    geo = zip_areas.select("zip", "county", "electric_utility_service_area").join(
        _counties(counties).where(F.col("state") == state), "county"
    )
    return industry.join(geo, "zip").select(*ENRICHED_COLUMNS)


def dropped_customers(
    customers: DataFrame, naics: DataFrame, zip_areas: DataFrame, counties: DataFrame, state: str = "California"
) -> DataFrame:
    """Customer rows the enrichment drops, each with the first lookup that failed.

    Reasons in order: ``no_naics``, ``no_zip``, ``no_county``, ``not_california``.
    Flags come from semi-joins against distinct keys, so no customer row is
    multiplied and every repeated row stays repeated.
    """
    codes = naics.select(F.col("naics").alias("naics")).where("naics IS NOT NULL").distinct()
    zips = zip_areas.select("zip").where("zip IS NOT NULL").distinct()
    county_states = _counties(counties).select("county", "state")
    zip_county = zip_areas.select("zip", "county").join(county_states, "county")
    zip_any_county = zip_county.select("zip").distinct().withColumn("_has_county", F.lit(True))
    zip_in_state = zip_county.where(F.col("state") == state).select("zip").distinct().withColumn("_in_state", F.lit(True))

    rows = customers.select("account_id", "service_address", "naics", extract_zip("service_address").alias("zip"))
    flagged = (
        rows.join(codes.withColumn("_has_naics", F.lit(True)), "naics", "left")
        .join(zips.withColumn("_has_zip", F.lit(True)), "zip", "left")
        .join(zip_any_county, "zip", "left")
        .join(zip_in_state, "zip", "left")
    )
    reason = (
        F.when(F.col("_has_naics").isNull(), F.lit("no_naics"))
        .when(F.col("_has_zip").isNull(), F.lit("no_zip"))
        .when(F.col("_has_county").isNull(), F.lit("no_county"))
        .when(F.col("_in_state").isNull(), F.lit("not_" + state.lower()))
    )
    return flagged.select("account_id", "service_address", "naics", "zip", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
