"""Type-2 customer history: reading, auditing and applying changes.

A version is valid on ``[effective_start_date, effective_end_date)``; the open end is
9999-12-31 with ``is_active`` true.  Applying changes is a set operation per
customer: the changes of a load are ordered by effective date with a window, each
is compared with its predecessor (the first with the stored active version), and the
versions to open and close follow directly, so no per-date loop runs on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.functions.columns import differs, parse_date
from cakeledger.operators.merge import BROADCAST_ROWS
from cakeledger.schemas import CUSTOMER_VERSION_COLUMNS, OPEN_END, TRACKED_CUSTOMER_COLUMNS

ATTRIBUTES = ["first_name", "last_name", "email", "phone", "number_of_orders"]


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def current_versions(versions: DataFrame) -> DataFrame:
    """Every active row as stored, with the number of active rows of its customer."""
    active = versions.filter(F.col("is_active"))
    return active.withColumn("active_rows", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))


def current_version_per_customer(versions: DataFrame) -> DataFrame:
    """One active version per customer: the latest start, then the latest ``updated_at``."""
    active = versions.filter(F.col("is_active"))
    w = Window.partitionBy("customer_id").orderBy(
        F.col("effective_start_date").desc_nulls_last(), F.col("updated_at").desc_nulls_last(),
        F.xxhash64(*[F.col(c) for c in versions.columns]).desc())
    return active.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def repair_history(versions: DataFrame) -> DataFrame:
    """The same versions as a well-formed history: no copies, gaps or overlaps, the last one active.

    Rows that differ only in their end date or active flag are one version. Each version
    ends where the next one starts, so of several with one start all but the last are empty.
    """
    identity = [c for c in CUSTOMER_VERSION_COLUMNS if c not in ("effective_end_date", "is_active")]
    in_order = Window.partitionBy("customer_id").orderBy("effective_start_date", "updated_at", *ATTRIBUTES)
    following = F.lead("effective_start_date").over(in_order)
    return (versions.select(*identity).distinct()
            .withColumn("_next", following)
            .select(*identity, F.coalesce("_next", open_end()).alias("effective_end_date"),
                    F.col("_next").isNull().alias("is_active")))


def versions_as_of(versions: DataFrame, on_date) -> DataFrame:
    """Versions valid on ``on_date``: start <= date < end (empty intervals never match)."""
    d = parse_date(F.lit(str(on_date)))
    return versions.filter((F.col("effective_start_date") <= d) & (d < F.col("effective_end_date")))


def _as_text(c: str) -> Column:
    return F.col(c).cast("string")


def change_diff(versions: DataFrame) -> DataFrame:
    """For each version after a customer's first: the tracked attributes that changed.

    Exact duplicate rows count once.  Versions are ordered by start date, then
    ``updated_at``.  Values are rendered as text, NULL kept.
    """
    distinct = versions.dropDuplicates()
    w = Window.partitionBy("customer_id").orderBy(
        F.col("effective_start_date").asc_nulls_first(), F.col("updated_at").asc_nulls_first(),
        F.xxhash64(*[F.col(c) for c in versions.columns]))
    with_prev = distinct.select(
        "customer_id", "effective_start_date",
        F.row_number().over(w).alias("_seq"),
        *[F.col(c).alias(c) for c in ATTRIBUTES],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in ATTRIBUTES])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_prev_{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 differs(F.col(c), F.col(f"_prev_{c}")).alias("changed"))
        for c in ATTRIBUTES])
    return (with_prev.filter(F.col("_seq") > 1)
            .select("customer_id", "effective_start_date",
                    F.explode(F.filter(entries, lambda e: e["changed"])).alias("e"))
            .select("customer_id", "effective_start_date", "e.column_name", "e.old_value", "e.new_value"))


def integrity_audit(versions: DataFrame) -> DataFrame:
    """Customers whose stored history breaks type-2 rules, one row per problem.

    Problems: several active rows, none active, exact duplicate rows, overlapping or
    gapped adjacent versions (ordered by start then end), an active flag that does
    not match the open end, and intervals that end before they start.  ``count`` is
    the number of rows or adjacent pairs showing the problem.
    """
    end_open = F.col("effective_end_date") == open_end()
    per_row = versions.groupBy("customer_id").agg(
        F.count_if(F.col("is_active")).alias("active"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("is_active") & ~end_open) | (~F.col("is_active") & end_open)).alias("bad_flag"),
        F.count_if(F.col("effective_end_date") < F.col("effective_start_date")).alias("reversed"),
    )
    dupes = (versions.groupBy(*versions.columns).count().filter("count > 1")
             .groupBy("customer_id").agg(F.sum("count").alias("duplicate_row")))
    w = Window.partitionBy("customer_id").orderBy("effective_start_date", "effective_end_date")
    pairs = (versions.select("customer_id", "effective_start_date",
                             F.lag("effective_end_date").over(w).alias("prev_end"))
             .filter(F.col("prev_end").isNotNull())
             .groupBy("customer_id").agg(
                 F.count_if(F.col("effective_start_date") < F.col("prev_end")).alias("overlap"),
                 F.count_if(F.col("effective_start_date") > F.col("prev_end")).alias("gap")))
    stats = (per_row.join(dupes, "customer_id", "left").join(pairs, "customer_id", "left")
             .fillna(0, ["duplicate_row", "overlap", "gap"]))
    checks = [("multiple_active", "active", F.col("active") > 1), ("no_active", "rows", F.col("active") == 0),
              ("duplicate_row", "duplicate_row", None), ("overlap", "overlap", None), ("gap", "gap", None),
              ("bad_flag", "bad_flag", None), ("reversed", "reversed", None)]
    problems = F.array(*[
        F.struct(F.lit(name).alias("problem"), F.col(col).cast("bigint").alias("count"),
                 (hit if hit is not None else F.col(col) > 0).alias("hit"))
        for name, col, hit in checks])
    return (stats.select("customer_id", F.explode(F.filter(problems, lambda p: p["hit"])).alias("p"))
            .select("customer_id", F.col("p.problem").alias("problem"), F.col("p.count").cast("bigint").alias("count")))


def _attrs_differ(prefix_a: str, prefix_b: str) -> Column:
    return reduce(lambda a, b: a | b,
                  [differs(F.col(f"{prefix_a}{c}"), F.col(f"{prefix_b}{c}")) for c in TRACKED_CUSTOMER_COLUMNS])


def detect_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Customers whose latest landed change differs from their current version.

    ``changes`` is one row per customer (the latest landed change).  The current
    version is the active row with the latest start, then latest ``updated_at``.
    Only changes newer than that version count.
    """
    current = current_version_per_customer(versions).select(
        "customer_id", F.col("updated_at").alias("_v_updated_at"),
        *[F.col(c).alias(f"_v_{c}") for c in TRACKED_CUSTOMER_COLUMNS])
    joined = changes.join(current, "customer_id", "inner").filter(F.col("updated_at") > F.col("_v_updated_at"))
    names = F.array(*[F.when(differs(F.col(c), F.col(f"_v_{c}")), F.lit(c)) for c in TRACKED_CUSTOMER_COLUMNS])
    return (joined.select("customer_id", "updated_at", F.filter(names, lambda n: n.isNotNull()).alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def customer_state(stored: DataFrame) -> DataFrame:
    """Per customer, in one aggregate: latest ``updated_at`` and the current version's attributes.

    The current version is the active row with the latest start, then the latest
    ``updated_at`` (a row hash settles exact ties), as in
    ``current_version_per_customer``; ``_has_active`` is NULL when no row is active.
    """
    active = F.col("is_active")
    rank = F.struct("effective_start_date", "updated_at", F.xxhash64(*[F.col(c) for c in stored.columns]))
    attrs = F.struct(*[F.col(c).alias(f"_a_{c}") for c in TRACKED_CUSTOMER_COLUMNS])
    return (stored.groupBy("customer_id").agg(
        F.max("updated_at").alias("_max_updated_at"),
        F.max_by(F.when(active, attrs), F.when(active, rank)).alias("_cur"),
        F.bool_or(active).alias("_any_active"))
        .select("customer_id", "_max_updated_at",
                F.when(F.col("_any_active"), F.lit(True)).alias("_has_active"),
                *[F.col(f"_cur._a_{c}").alias(f"_a_{c}") for c in TRACKED_CUSTOMER_COLUMNS]))


def new_versions_from_changes(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Work out which changes open a version, given the stored history.

    ``changes`` holds at most one row per (customer_id, effective_date), with the
    tracked attributes and ``updated_at``.  A change is ignored unless it is newer than
    every stored ``updated_at`` of its customer.  Ordered by effective date, each
    change is compared with its predecessor; the first is compared with the stored
    active version (latest start, then latest ``updated_at``).  Because an unapplied
    change equals the version then active, comparing neighbours gives exactly the
    result of applying the changes one by one.

    Returns ``(opened, closing)``: the versions to open, and per customer the
    effective date at which its stored active rows close.
    """
    state = customer_state(stored)
    fresh = (changes.join(state, "customer_id", "left")
             .filter(F.col("_max_updated_at").isNull() | (F.col("updated_at") > F.col("_max_updated_at"))))
    w = Window.partitionBy("customer_id").orderBy("effective_date")
    seq = fresh.select(
        "*", F.row_number().over(w).alias("_seq"),
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in TRACKED_CUSTOMER_COLUMNS])
    first_differs = F.when(F.col("_has_active").isNull(), F.lit(True)).otherwise(_attrs_differ("", "_a_"))
    applies = F.when(F.col("_seq") == 1, first_differs).otherwise(_attrs_differ("", "_p_"))
    applied = seq.filter(applies)
    wa = Window.partitionBy("customer_id").orderBy("effective_date")
    next_start = F.lead("effective_date").over(wa)
    opened = applied.select(
        "customer_id", *TRACKED_CUSTOMER_COLUMNS, "updated_at",
        F.col("effective_date").alias("effective_start_date"),
        F.coalesce(next_start, open_end()).alias("effective_end_date"),
        next_start.isNull().alias("is_active"))
    closing = applied.groupBy("customer_id").agg(F.min("effective_date").alias("_close_date"))
    return opened.select(*CUSTOMER_VERSION_COLUMNS), closing


def apply_changes(stored: DataFrame, changes: DataFrame,
                  changes_bound: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one load of customer changes to the stored history.

    Every active row of a customer with an applied change closes (end = the first
    applied effective date, inactive); closed rows never change; other rows,
    duplicates included, are kept.  ``changes_bound``, a known upper bound on the
    rows of ``changes``, lets the close step broadcast.  Returns ``(history, opened)``.
    """
    opened, closing = new_versions_from_changes(stored, changes)
    # Few customers change per load: when a known bound on the change rows allows,
    # broadcast their close dates so the history is not shuffled just to close rows.
    if changes_bound is not None and changes_bound <= BROADCAST_ROWS:
        closing = F.broadcast(closing)
    closed = (stored.join(closing, "customer_id", "left")
              .select(*[F.when(F.col("is_active") & F.col("_close_date").isNotNull(), F.col("_close_date"))
                        .otherwise(F.col("effective_end_date")).alias(c) if c == "effective_end_date"
                        else (F.when(F.col("is_active") & F.col("_close_date").isNotNull(), F.lit(False))
                              .otherwise(F.col("is_active")).alias(c) if c == "is_active" else F.col(c))
                        for c in CUSTOMER_VERSION_COLUMNS]))
    return closed.unionByName(opened), opened
