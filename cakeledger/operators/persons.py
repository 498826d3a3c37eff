"""People behind customer accounts: accounts that share an email or a phone belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.functions.columns import normal_text
from cakeledger.operators.components import connected_components


def account_contacts(customers: DataFrame) -> DataFrame:
    """``(customer_id, contact)``: each account's emails and phones in the form they are compared in.

    Emails count without case and outer white space, phones by their digits. A contact of
    which nothing is left is no contact.
    """
    email = F.nullif(normal_text("email"), F.lit(""))
    phone = F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))
    return (customers.filter(F.col("customer_id").isNotNull())
            .select("customer_id", F.explode(F.array(F.concat(F.lit("email "), email), F.concat(F.lit("phone "), phone)))
                    .alias("contact"))
            .filter(F.col("contact").isNotNull()).distinct())


def link_accounts(customers: DataFrame) -> DataFrame:
    """One row per account with its person (the smallest linked account) and the person's accounts.

    Each contact links its accounts to the smallest of them, so a contact that very many
    accounts share gives one link per account, not one per pair.
    """
    contacts = account_contacts(customers)
    least = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count("*").alias("sharing"))
    links = (contacts.join(least.filter("sharing > 1"), "contact")
             .select(F.col("customer_id").alias("a"), "b"))
    persons = connected_components(links)
    accounts = (customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
                .join(persons.withColumnRenamed("node", "customer_id"), "customer_id", "left")
                .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = accounts.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return accounts.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
