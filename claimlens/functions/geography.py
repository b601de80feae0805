"""US state and territory reference data: Census names, regions and divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OTHER_REGION = "Territory / Other"

# Census Bureau regions and divisions of the 50 states and DC, with state names:
# (code, name, region, division).
STATES = [
    ("CT", "Connecticut", "Northeast", "New England"),
    ("ME", "Maine", "Northeast", "New England"),
    ("MA", "Massachusetts", "Northeast", "New England"),
    ("NH", "New Hampshire", "Northeast", "New England"),
    ("RI", "Rhode Island", "Northeast", "New England"),
    ("VT", "Vermont", "Northeast", "New England"),
    ("NJ", "New Jersey", "Northeast", "Middle Atlantic"),
    ("NY", "New York", "Northeast", "Middle Atlantic"),
    ("PA", "Pennsylvania", "Northeast", "Middle Atlantic"),
    ("IL", "Illinois", "Midwest", "East North Central"),
    ("IN", "Indiana", "Midwest", "East North Central"),
    ("MI", "Michigan", "Midwest", "East North Central"),
    ("OH", "Ohio", "Midwest", "East North Central"),
    ("WI", "Wisconsin", "Midwest", "East North Central"),
    ("IA", "Iowa", "Midwest", "West North Central"),
    ("KS", "Kansas", "Midwest", "West North Central"),
    ("MN", "Minnesota", "Midwest", "West North Central"),
    ("MO", "Missouri", "Midwest", "West North Central"),
    ("NE", "Nebraska", "Midwest", "West North Central"),
    ("ND", "North Dakota", "Midwest", "West North Central"),
    ("SD", "South Dakota", "Midwest", "West North Central"),
    ("DE", "Delaware", "South", "South Atlantic"),
    ("DC", "District of Columbia", "South", "South Atlantic"),
    ("FL", "Florida", "South", "South Atlantic"),
    ("GA", "Georgia", "South", "South Atlantic"),
    ("MD", "Maryland", "South", "South Atlantic"),
    ("NC", "North Carolina", "South", "South Atlantic"),
    ("SC", "South Carolina", "South", "South Atlantic"),
    ("VA", "Virginia", "South", "South Atlantic"),
    ("WV", "West Virginia", "South", "South Atlantic"),
    ("AL", "Alabama", "South", "East South Central"),
    ("KY", "Kentucky", "South", "East South Central"),
    ("MS", "Mississippi", "South", "East South Central"),
    ("TN", "Tennessee", "South", "East South Central"),
    ("AR", "Arkansas", "South", "West South Central"),
    ("LA", "Louisiana", "South", "West South Central"),
    ("OK", "Oklahoma", "South", "West South Central"),
    ("TX", "Texas", "South", "West South Central"),
    ("AZ", "Arizona", "West", "Mountain"),
    ("CO", "Colorado", "West", "Mountain"),
    ("ID", "Idaho", "West", "Mountain"),
    ("MT", "Montana", "West", "Mountain"),
    ("NV", "Nevada", "West", "Mountain"),
    ("NM", "New Mexico", "West", "Mountain"),
    ("UT", "Utah", "West", "Mountain"),
    ("WY", "Wyoming", "West", "Mountain"),
    ("AK", "Alaska", "West", "Pacific"),
    ("CA", "California", "West", "Pacific"),
    ("HI", "Hawaii", "West", "Pacific"),
    ("OR", "Oregon", "West", "Pacific"),
    ("WA", "Washington", "West", "Pacific"),
]

# Territories: named, but outside the Census regions.
TERRITORIES = [
    ("PR", "Puerto Rico"),
    ("VI", "U.S. Virgin Islands"),
    ("GU", "Guam"),
    ("MP", "Northern Mariana Islands"),
    ("AS", "American Samoa"),
]

CENSUS_REGIONS = ["Northeast", "Midwest", "South", "West"]


def state_lookup(spark: SparkSession) -> DataFrame:
    """The 56 known codes with name, region and division; a fixed-size table (broadcast-safe)."""
    rows = list(STATES) + [(code, name, OTHER_REGION, OTHER_REGION) for code, name in TERRITORIES]
    return spark.createDataFrame(
        rows, "lookup_abbr string, lookup_name string, lookup_region string, lookup_division string"
    )


def attach_state_names(df: DataFrame, state_col: str = "state_abbr") -> DataFrame:
    """Add ``state_name``, ``census_region`` and ``census_division`` for ``state_col``.

    Unknown codes are their own name and fall in ``Territory / Other``. The lookup has a
    fixed 56 rows, so it is broadcast.
    """
    lookup = F.broadcast(state_lookup(df.sparkSession))
    joined = df.join(lookup, df[state_col] == lookup["lookup_abbr"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("lookup_name"), df[state_col]).alias("state_name"),
        F.coalesce(F.col("lookup_region"), F.lit(OTHER_REGION)).alias("census_region"),
        F.coalesce(F.col("lookup_division"), F.lit(OTHER_REGION)).alias("census_division"),
    )
