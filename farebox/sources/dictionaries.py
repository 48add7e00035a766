"""The static code dictionaries of the trip record.

They are written as ``VALUES`` relations, so the optimizer knows their real,
tiny size and broadcasts them in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Vendor codes: the technology provider that supplied the record.
VENDORS = ((1, "Creative Mobile Technologies"), (2, "VeriFone Inc"))

# Rate codes: the final rate in effect at the end of the trip.
RATES = (
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
)

# Payment codes: how the passenger paid. "Unknown" is a real label of code 5.
PAYMENTS = (
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
)

# name -> (pairs, key column, label column)
DICTIONARIES = {
    "vendor": (VENDORS, "vendor_id", "vendor_name"),
    "rate": (RATES, "rate_code_id", "rate_type"),
    "payment": (PAYMENTS, "payment_id", "payment"),
}


def dictionary(spark: SparkSession, name: str) -> DataFrame:
    """One code dictionary as a two-column DataFrame (int code, string label)."""
    pairs, key, label = DICTIONARIES[name]
    rows = ", ".join(f"({code}, '{text}')" for code, text in pairs)
    return spark.sql(
        f"SELECT CAST(k AS INT) AS {key}, CAST(v AS STRING) AS {label} FROM VALUES {rows} AS t(k, v)"
    )
