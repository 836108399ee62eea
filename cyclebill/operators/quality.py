"""Integrity rules of the billing schema, checked table-wide.

The billing database enforced keys, references and row rules on insert;
Parquet enforces nothing, so each rule is a Spark job that returns its
violations as ``(table_name, rule, row_key)`` rows, where ``row_key`` is the
violating row's first column in decimal digits.  Each check scans a table
once: per-row rules are evaluated together into an array of rule names that is
then exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cyclebill.schema import (BILL_STATUSES, CARD_DEFAULTS, CYCLE_KEY, FOREIGN_KEYS,
                              PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS)
from cyclebill.session import stored

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def row_key(df: DataFrame) -> Column:
    """The first column in decimal digits; 'NULL' when it is missing."""
    return F.coalesce(F.col(df.columns[0]).cast("string"), F.lit("NULL"))


def _rules_to_rows(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Evaluate ``(rule, violated)`` pairs in one pass and emit one row per hit."""
    hits = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (df.select(row_key(df).alias("row_key"), F.explode(hits).alias("rule"))
            .filter(F.col("rule").isNotNull())
            .select(F.lit(table).alias("table_name"), "rule", "row_key")
            .distinct())


def check_not_null(df: DataFrame, table: str,
                   required: list[str] | None = None) -> DataFrame:
    """Rows with NULL in a required column (rule ``not_null:<column>``)."""
    cols = required if required is not None else REQUIRED_COLUMNS[table]
    return _rules_to_rows(df, table, [(f"not_null:{c}", F.col(c).isNull()) for c in cols])


def check_primary_key(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Key values that are NULL or occur on two or more rows, with their count.

    The per-key count aggregates partially on each task before the shuffle.
    """
    k = key or PRIMARY_KEYS[table]
    return (df.groupBy(k).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter((F.col("occurrences") >= 2) | F.col(k).isNull())
            .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.coalesce(F.col(k).cast("string"), F.lit("NULL")).alias("row_key"),
                    "occurrences"))


def email_match_key(email: Column) -> Column:
    """E-mail as the billing database compares it: case-insensitive, trailing
    blanks ignored, leading blanks significant."""
    return F.lower(F.regexp_replace(email, r" +$", ""))


def duplicated_rows(df: DataFrame, key_cols: list[Column], table: str, rule: str) -> DataFrame:
    """Rows whose alternate key occurs on two or more rows (NULLs group together).

    Counting goes through a partial aggregate; only keys that repeat are
    joined back, with a null-safe equi-join.
    """
    names = [f"_k{i}" for i in range(len(key_cols))]
    keyed = df.select(row_key(df).alias("row_key"), *[c.alias(n) for c, n in zip(key_cols, names)])
    dup = (keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
           .select(*[F.col(n).alias(n + "_d") for n in names]))
    cond = reduce(lambda a, b: a & b, [keyed[n].eqNullSafe(dup[n + "_d"]) for n in names])
    return (keyed.join(dup, cond, "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_key")
            .distinct())


def alternate_key(table: str) -> tuple[str, list[Column]] | None:
    """Rule name and columns of a table's key besides its primary key."""
    return {"customers": ("unique:email", [email_match_key(F.col("email"))]),
            "bills": ("unique:cycle", [F.col(c) for c in CYCLE_KEY]),
            "bill_transactions": ("unique:bill_txn", [F.col("bill_id"), F.col("txn_id")])}.get(table)


def check_unique(customers: DataFrame, bills: DataFrame) -> DataFrame:
    """Rows breaking an alternate key: customer e-mail, and the bill cycle key."""
    email = duplicated_rows(customers, [email_match_key(F.col("email"))], "customers",
                            "unique:email")
    cycle = duplicated_rows(bills, [F.col("card_id"), F.col("billing_start_date"),
                                    F.col("billing_end_date")], "bills", "unique:cycle")
    return email.unionByName(cycle)


def check_bill_line_pairs(lines: DataFrame) -> DataFrame:
    """Bill lines whose (bill_id, txn_id) pair occurs more than once."""
    return duplicated_rows(lines, [F.col("bill_id"), F.col("txn_id")], "bill_transactions",
                           "unique:bill_txn")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row (``fk:<column>``)."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        p = tables[parent].select(F.col(pcol).alias("_parent_key"))
        orphans = (c.filter(F.col(col).isNotNull())
                   .join(p, F.col(col) == F.col("_parent_key"), "left_anti"))
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(f"fk:{col}").alias("rule"),
                                    row_key(c).alias("row_key")).distinct())
    return reduce(DataFrame.unionByName, parts)


def status_known(status: Column) -> Column:
    """Bill status in the accepted list, ignoring case and trailing blanks."""
    return F.upper(F.regexp_replace(status, r" +$", "")).isin(BILL_STATUSES)


def row_rules(table: str) -> list[tuple[str, Column]]:
    """``(rule, violated)`` pairs of a table; a rule on a NULL value passes."""
    c = F.col
    if table == "cards":
        return [("billing_day_range", ~c("billing_day").between(1, 31))]
    if table in ("card_txns", "payments"):
        return [("amount_positive", ~(c("amount") > 0))]
    if table == "bills":
        return [("remaining_nonnegative", ~(c("remaining_amount") >= 0)),
                ("status_known", ~status_known(c("bill_status"))),
                ("start_before_end", ~(c("billing_start_date") < c("billing_end_date"))),
                ("total_covers_minimum", ~(c("total_amount") >= c("minimum_due")))]
    return []


def _violated(cond: Column) -> Column:
    """True only when the rule's condition is known to be violated."""
    return F.coalesce(cond, F.lit(False))


def check_rules(df: DataFrame, table: str) -> DataFrame:
    rules = [(n, _violated(cond)) for n, cond in row_rules(table)]
    return _rules_to_rows(df, table, rules)


def key_text(*cols: Column) -> Column:
    """Key columns as one text, in which missing values equal each other."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("NULL")) for c in cols])


def audit_entries(df: DataFrame, name: str, tables: dict[str, DataFrame]) -> tuple[list[Column], list[Column]]:
    """What the audit looks at in each row of a table: broken row rules, and keys.

    Both are structs (rule, space, value, owns).  A key's ``space`` is the set
    it must be unique in, or refer to; ``owns`` tells which.
    """
    def entry(rule: str, space: str, value: Column, owns: bool | None) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(space).alias("space"), value.alias("value"),
                        F.lit(owns).cast("boolean").alias("owns"))

    broken = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS.get(name, [])]
    broken += [(n, _violated(cond)) for n, cond in row_rules(name)]
    keys = []
    if name in PRIMARY_KEYS:
        broken.append(("primary_key", F.col(PRIMARY_KEYS[name]).isNull()))
        keys.append(entry("primary_key", name, key_text(F.col(PRIMARY_KEYS[name])), True))
    if alternate_key(name):
        rule, cols = alternate_key(name)
        keys.append(entry(rule, f"{name} {rule}", key_text(*cols), True))
    keys += [F.when(F.col(col).isNotNull(), entry(f"fk:{col}", parent, key_text(F.col(col)), False))
             for child, col, parent, _ in FOREIGN_KEYS if child == name and parent in tables]
    return [F.when(cond, entry(rule, "row", row_key(df), None)) for rule, cond in broken], keys


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule over the given billing tables.

    Each table is read twice.  The first pass counts the owners of all keys,
    whether a row has the key or refers to it, in one aggregation that starts
    before the shuffle; keys without exactly one owner are stored.  The second
    pass finds the rows that have or refer to these, and evaluates row rules.
    """
    entries = {name: audit_entries(df, name, tables) for name, df in tables.items()}

    def exploded(name: str, found: list[Column]) -> DataFrame:
        df = tables[name]
        return (df.select(row_key(df).alias("row_key"), F.explode(F.array_compact(F.array(*found))).alias("e"))
                .select(F.lit(name).alias("table_name"), "row_key", "e.*"))

    keys = reduce(DataFrame.unionByName, [exploded(name, found) for name, (_, found) in entries.items() if found])
    suspect = stored(keys.groupBy("space", "value").agg(F.count_if("owns").alias("owners")).filter("owners <> 1"), "suspect_keys")
    rows = reduce(DataFrame.unionByName, [exploded(name, broken + found) for name, (broken, found) in entries.items() if broken + found])
    return (rows.join(suspect, ["space", "value"], "left")
            .filter("owns is null or (owns and owners > 1) or (not owns and owners = 0)")
            .select(*VIOLATION_COLUMNS).distinct())


def conform_types(df: DataFrame, table: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Text values longer than the declared column length, with their length."""
    lim = limits if limits is not None else TEXT_LIMITS[table]
    cols = list(lim.items())
    entries = F.array_compact(F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                         F.length(c).alias("length")))
        for c, n in cols]))
    return (df.select(row_key(df).alias("row_key"), entries.alias("e"))
            .filter(F.size("e") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("e").alias("e"), "row_key")
            .select("table_name", "e.column_name", "row_key", F.col("e.length").cast("int").alias("length"))
            .distinct())


def apply_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Fill columns that were not given with the schema defaults.

    A column missing from the frame is added with its default; a NULL value
    counts as not given.
    """
    d = defaults if defaults is not None else CARD_DEFAULTS
    out = df
    for col, value in d.items():
        if col in out.columns:
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
        else:
            out = out.withColumn(col, F.lit(value))
    return out


def transaction_reasons(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Each distinct transaction with its sorted rejection reasons.

    Repeated rows are dropped first (shuffle on ``txn_id``); the card check is
    a left join against the card keys, which Spark broadcasts when the card
    key list is small enough and otherwise shuffles with skew splitting.
    """
    known = cards.select(F.col("card_id").alias("_known_card")).distinct()
    t = txns.distinct()
    j = t.join(known, t.card_id == known._known_card, "left")
    c = F.col
    reasons = F.array_compact(F.array(
        F.when(c("_known_card").isNull(), F.lit("unknown_card")),
        F.when(c("amount").isNull(), F.lit("amount_missing")),
        F.when(c("amount") <= 0, F.lit("amount_not_positive")),
        F.when(F.length("txn_type") > 50, F.lit("txn_type_too_long")),
        F.when(F.length("description") > 255, F.lit("description_too_long"))))
    return (j.withColumn("reasons", F.array_sort(reasons).cast(ArrayType(StringType())))
            .drop("_known_card").withColumn("accepted", F.size("reasons") == 0))


def conform_to_schema(df: DataFrame, schema) -> DataFrame:
    """Cast every column to its declared type; a value that does not fit
    becomes NULL (and is then caught by the not-null and row rules)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                       if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def insert_reasons(new: DataFrame, stored: DataFrame | None, table: str,
                   parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows to insert with the sorted ``reasons`` to refuse them; none = accepted.

    A row is refused when a required column is NULL, a row rule fails, a
    reference names no parent row (parents are given by table name), its key is
    NULL or repeats a stored key or another new row, or a declared text length
    is exceeded.  Rows without any of these compete for the table's alternate
    key (NULLs count as equal): a stored row holds it, else the new row with the
    smallest primary key gets it.
    """
    key = PRIMARY_KEYS.get(table)
    c = F.col
    reasons = [F.when(c(col).isNull(), F.lit(f"not_null:{col}"))
               for col in REQUIRED_COLUMNS.get(table, []) if col in new.columns]
    reasons += [F.when(_violated(cond), F.lit(name)) for name, cond in row_rules(table)]
    reasons += [F.when(F.length(col) > n, F.lit(f"too_long:{col}"))
                for col, n in TEXT_LIMITS.get(table, {}).items() if col in new.columns]
    rows = new
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table or not parents or parent not in parents:
            continue
        flag = f"_has_{col}"
        keys = parents[parent].select(F.col(pcol).alias(f"_p_{col}")).distinct() \
            .withColumn(flag, F.lit(True))
        rows = rows.join(keys, rows[col] == keys[f"_p_{col}"], "left").drop(f"_p_{col}")
        reasons.append(F.when(c(col).isNotNull() & c(flag).isNull(), F.lit(f"fk:{col}")))
    if key is not None:
        if stored is not None:
            taken = stored.select(F.col(key).alias("_stored_key")).distinct() \
                .withColumn("_taken", F.lit(True))
            rows = rows.join(taken, rows[key] == taken["_stored_key"], "left").drop("_stored_key")
            reasons.append(F.when(c("_taken").isNotNull(), F.lit("primary_key:stored")))
        repeats = (new.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
                   .filter("_copies > 1").withColumnRenamed(key, "_dup_key"))
        rows = rows.join(repeats, rows[key].eqNullSafe(repeats["_dup_key"]), "left").drop("_dup_key")
        reasons.append(F.when(c("_copies").isNotNull(), F.lit("primary_key:repeated")))
    helper = [x for x in rows.columns if x.startswith("_")]
    decided = rows.withColumn("reasons", F.array_sort(F.array_compact(F.array(*reasons)))).drop(*helper)
    if alternate_key(table) is None:
        return decided
    rule, columns = alternate_key(table)
    names = [f"_k{i}" for i in range(len(columns))]

    def claims(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*[col.alias(n) for n, col in zip(names, columns)],
                         F.struct(F.lit(is_new).alias("is_new"), c(key).alias("id")).alias("claim"))

    claimed = claims(decided.filter(F.size("reasons") == 0), True)
    if stored is not None:
        claimed = claimed.unionByName(claims(stored, False))
    # Joined back by primary key: a group of very many equal keys (missing e-mails) stays spread.
    holders = (claimed.groupBy(*names).agg(F.min("claim").alias("first")).filter("first.is_new")
               .select(F.col("first.id").alias("_holder")))
    return (decided.join(holders, c(key) == c("_holder"), "left")
            .withColumn("reasons", F.when((F.size("reasons") == 0) & c("_holder").isNull(), F.array(F.lit(rule)))
                        .otherwise(c("reasons"))).drop("_holder"))


def validated_insert(new: DataFrame, stored: DataFrame | None, table: str,
                     parents: dict[str, DataFrame] | None = None,
                     on_error: str = "split") -> tuple[DataFrame, DataFrame]:
    """Split rows to insert into ``(accepted, rejected)`` by ``insert_reasons``.

    ``on_error="fail"`` raises instead when any row would be rejected, as the
    database would for the whole statement.
    """
    decided = insert_reasons(new, stored, table, parents)
    accepted = decided.filter(F.size("reasons") == 0).drop("reasons")
    rejected = decided.filter(F.size("reasons") > 0)
    if on_error == "fail" and rejected.limit(1).count() > 0:
        first = rejected.first()
        raise ValueError(f"insert into {table} rejected: {first['reasons']}")
    return accepted, rejected
