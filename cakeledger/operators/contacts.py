"""A contact book: every email and phone pair a customer has had, with when it was seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTACT_KEY = ["customer_id", "email", "phone"]


def contact_rows(customers: DataFrame) -> DataFrame:
    """Customer rows as book entries; rows without an id, a time or any contact are left out."""
    usable = (F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull()
              & (F.col("email").isNotNull() | F.col("phone").isNotNull()))
    return customers.filter(usable).select(*CONTACT_KEY, F.col("updated_at").alias("first_seen"),
                                           F.col("updated_at").alias("last_seen"))


def merge_contacts(entries: DataFrame, match_nulls: bool = True) -> DataFrame:
    """One entry per customer, email and phone, spanning all times it was seen.

    NULLs equal each other, so merging the same entries again changes nothing. Without
    ``match_nulls`` an entry with a NULL email or phone matches none and stays as it is.
    """
    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*CONTACT_KEY).agg(F.min("first_seen").alias("first_seen"),
                                              F.max("last_seen").alias("last_seen"))

    if match_nulls:
        return merged(entries)
    partial = F.col("email").isNull() | F.col("phone").isNull()
    return merged(entries.filter(~partial)).unionByName(entries.filter(partial))
