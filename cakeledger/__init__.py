"""cakeledger: order and customer warehouse jobs for a custom-cake shop, on Spark.

Landed JSON response pages are parsed with declared schemas, flattened into typed
rows, merged into a current-state orders table by keyed upsert and into a type-2
customer history, and turned into fulfilment reports (upcoming orders, this week's
paid queue, missing payments, workload).  Every job is a DataFrame plan; loads
also run incrementally with Structured Streaming.
"""

__all__ = ["session", "schemas"]
