"""Data quality checks. Each ``check_`` function returns its violations; an empty result passes."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.errors import JobError
from tillhouse.functions.amounts import zero_if_null
from tillhouse.functions.calendar import hours_between, timestamp_ntz_literal
from tillhouse.operators.frames import (
    with_label_columns,
    all_not_null,
    create_local_df,
    union_all,
)
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.scratch import is_broadcastable, materialize_if_large

NOT_NULL, UNIQUE = "not_null", "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
PASS = "pass"
WARN = "warn"
FAIL = "fail"
ERROR = "error"

_VALUE_CHECKS = (NOT_NULL, ACCEPTED_VALUES)
_KEY_CHECKS = (UNIQUE, RELATIONSHIPS)

# Integer keys that differ only in this many low-order bits are aggregated into one row.
_BLOCK_BITS = 4


class ChecksFailedError(JobError):
    """Raised when data quality checks fail and downstream steps should not run."""


@dataclass(frozen=True)
class Rule:
    """A single-column check. Relationship checks reference the same column in table `parent`."""

    table: str
    column: str
    check: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    severity: str = FAIL


@dataclass(frozen=True)
class FreshnessRule:
    """Age thresholds, in hours, for the latest value of a timestamp column."""

    table: str
    column: str
    warn_after_hours: int
    error_after_hours: int

    def rate(self, age_hours: Column) -> Column:
        """Return pass, warn or error. An age equal to a threshold is within it; null is an error."""
        return (
            F.when(age_hours <= self.warn_after_hours, PASS)
            .when(age_hours <= self.error_after_hours, WARN)
            .otherwise(ERROR)
        )


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in `columns`, with the null column named in ``column_name``."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    invalid_rows = df.filter(~all_not_null(*columns))
    return invalid_rows.select(
        F.explode(F.array_compact(null_columns)).alias("column_name"), "*"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``occurrences``."""
    counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(F.col("occurrences") > 1)


def find_duplicate_ids(df: DataFrame, column: str) -> DataFrame:
    """Extend `check_unique` with ``distinct_rows`` to distinguish exact duplicates from conflicts.

    Ids are counted first, so full rows are shuffled only for the few duplicated ids.
    """
    duplicate_ids = materialize_if_large(check_unique(df, column).select(column))
    versions = (
        lookup_join(df, duplicate_ids, [column], "semi").groupBy(*df.columns).count()
    )
    return versions.groupBy(column).agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("distinct_rows")
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return each non-null value not in `values`, with its ``occurrences``."""
    invalid_rows = df.filter(~F.col(column).isin(list(values)))
    return invalid_rows.groupBy(column).agg(F.count("*").alias("occurrences"))


def find_orphan_ids(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return each non-null child id missing from the parent's `column`, with its ``occurrences``."""
    child_ids = (
        child.filter(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    parent_ids = parent.select(column)
    if not is_broadcastable(parent_ids):
        # For a small child batch, semi-join first to avoid shuffling unreferenced parent ids.
        parent_ids = (
            parent_ids.join(child_ids, column, "semi")
            if is_broadcastable(child_ids)
            else parent_ids
        ).distinct()
    return child_ids.join(parent_ids, column, "anti")


def check_relationship(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the child rows whose id is reported by `find_orphan_ids`.

    The orphan ids are usually small enough to broadcast, even when the parent is not.
    """
    orphan_ids = materialize_if_large(
        find_orphan_ids(child, column, parent).select(column)
    )
    return lookup_join(child, orphan_ids, [column], "semi")


def null_counts(df: DataFrame) -> DataFrame:
    """Return the position, row count and null count of every column, in a single scan."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    return counts.select(
        "row_count", F.posexplode("filled").alias("index", "filled")
    ).select(
        F.get(F.lit(df.columns), "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Return the failure count and status of every rule.

    Each table is scanned at most twice: once for value checks and once for key checks. A DataFrame
    passed under several names is treated as a single table.
    """
    canonical_names = {
        name: next(n for n in tables if tables[n] is tables[name]) for name in tables
    }
    canonical_rules = [
        replace(
            rule,
            table=canonical_names[rule.table],
            parent=canonical_names.get(rule.parent),
        )
        for rule in rules
    ]
    rule_numbers = {rule: rule_no for rule_no, rule in enumerate(canonical_rules)}
    if unknown_checks := {rule.check for rule in rules} - {
        *_VALUE_CHECKS,
        *_KEY_CHECKS,
    }:
        raise ValueError(f"Unknown checks: {', '.join(sorted(unknown_checks))}")
    failure_counts = (
        count_failures(tables, selected_rules)
        for count_failures, checks in [
            (_value_failures, _VALUE_CHECKS),
            (_key_failures, _KEY_CHECKS),
        ]
        if (
            selected_rules := {
                rule: rule_no
                for rule, rule_no in rule_numbers.items()
                if rule.check in checks
            }
        )
    )
    rules_df = create_local_df(
        tables[rules[0].table].sparkSession,
        [
            (rule_numbers[canonical], r.table, r.column, r.check, r.severity)
            for r, canonical in zip(rules, canonical_rules)
        ],
        "rule_no int, table_name string, column_name string, check_name string, severity string",
    )
    totals = (
        union_all(failure_counts)
        .groupBy("rule_no")
        .agg(F.sum("failures").alias("failures"))
    )
    failures = zero_if_null("failures")
    return rules_df.join(totals, "rule_no", "left").select(
        "table_name",
        "column_name",
        "check_name",
        failures.alias("failures"),
        F.when(failures == 0, PASS).otherwise(F.col("severity")).alias("status"),
    )


def _value_failures(
    tables: Mapping[str, DataFrame], rules: Mapping[Rule, int]
) -> DataFrame:
    """Count not-null failures per row and accepted-values failures per distinct value.

    Predicate pushdown uses Parquet statistics to skip most valid rows.
    """

    def find_violations(table_name: str) -> DataFrame:
        conditions, violations = [], []
        for rule, rule_no in rules.items():
            if rule.table == table_name:
                value = F.col(rule.column)
                is_invalid = (
                    value.isNull()
                    if rule.check == NOT_NULL
                    else ~value.isin(*rule.values)
                )
                value_str = value.cast("string").alias("value")
                conditions.append(is_invalid)
                violations.append(
                    F.when(
                        is_invalid, F.struct(F.lit(rule_no).alias("rule_no"), value_str)
                    )
                )
        invalid_rows = tables[table_name].filter(reduce(operator.or_, conditions))
        return invalid_rows.select(F.inline(F.array(*violations))).filter(
            all_not_null("rule_no")
        )

    return (
        union_all(map(find_violations, dict.fromkeys(rule.table for rule in rules)))
        .groupBy("rule_no", "value")
        .agg(F.when(F.isnull("value"), F.count("*")).otherwise(1).alias("failures"))
        .drop("value")
    )


def _key_failures(
    tables: Mapping[str, DataFrame], rules: Mapping[Rule, int]
) -> DataFrame:
    """Count uniqueness and relationship failures in one pass over the parent and child tables."""
    tables_by_key: dict[tuple[str, str], list[str]] = {}
    for rule in rules:
        parent = rule.parent or rule.table
        tables_by_key.setdefault((parent, rule.column), [parent]).extend(
            [rule.table] if rule.parent else []
        )
    key_refs = [
        (table, column, key_no, position)
        for key_no, ((_, column), names) in enumerate(tables_by_key.items())
        for position, table in enumerate(names)
    ]
    key_types = {
        tables[table].schema[column].dataType for table, column, _, _ in key_refs
    }
    common_type = key_types.pop() if len(key_types) == 1 else "string"

    def extract_keys(table_name: str) -> DataFrame:
        keys = (
            F.struct(
                F.lit(key_no),
                F.lit(position),
                F.col(column).cast(common_type).alias("value"),
            )
            for table, column, key_no, position in key_refs
            if table == table_name
        )
        return (
            tables[table_name]
            .select(F.inline(F.array(*keys)))
            .toDF("key_no", "place", "value")
        )

    positions = range(max(map(len, tables_by_key.values())))
    all_keys = union_all(
        map(extract_keys, dict.fromkeys(table for table, _, _, _ in key_refs))
    )
    referenced_keys = [
        key_no for key_no, names in enumerate(tables_by_key.values()) if len(names) > 1
    ]
    rows_per_table = (
        F.when(F.col("place") == position, F.col("rows")).otherwise(0)
        for position in positions
    )
    counts = (
        _count_keys(all_keys.filter(all_not_null("value")))
        .filter(F.col("key_no").isin(referenced_keys) | F.col("may_repeat"))
        .groupBy("key_no", "value")
        .agg(
            *(
                F.sum(rows).alias(f"rows_{position}")
                for position, rows in enumerate(rows_per_table)
            )
        )
    )

    def count_failures(rule: Rule) -> Column:
        key = (rule.parent or rule.table, rule.column)
        parent_count = F.col("rows_0")
        is_rule_key = F.col("key_no") == list(tables_by_key).index(key)
        orphans = F.when(
            is_rule_key & (parent_count == 0),
            F.col(f"rows_{tables_by_key[key].index(rule.table)}"),
        )
        failures = (
            F.sum(orphans)
            if rule.parent
            else F.count_if(is_rule_key & (parent_count > 1))
        )
        return F.struct(F.lit(rules[rule]).alias("rule_no"), failures.alias("failures"))

    invalid_keys = counts.filter(F.col("rows_0") != 1)
    return invalid_keys.agg(
        F.array(*map(count_failures, rules)).alias("totals")
    ).select(F.inline("totals"))


def _count_keys(keys: DataFrame) -> DataFrame:
    """Return `keys` with a partial count (``rows``) and a possible-duplicate flag (``may_repeat``).

    Integer keys are aggregated in blocks of consecutive values, with one counter per value.
    Sequential ids occupy few blocks, so far fewer rows are hashed and shuffled than there are ids.
    """
    if is_broadcastable(keys) or not isinstance(
        keys.schema["value"].dataType, IntegralType
    ):
        return keys.withColumns({"rows": F.lit(1), "may_repeat": F.lit(True)})
    block_size = 2**_BLOCK_BITS
    value = F.col("value").cast("long")
    row_count = F.col("rows")
    counters = (
        F.sum((value.bitwiseAND(block_size - 1) == n).cast("long"))
        for n in range(block_size)
    )
    return (
        keys.groupBy("key_no", "place", value.bitwiseAND(-block_size).alias("first"))
        .agg(F.array(*counters).alias("counters"))
        .select(
            "key_no", "place", "first", F.posexplode("counters").alias("offset", "rows")
        )
        .filter(row_count > 0)
        .withColumns(
            {"value": F.col("first") + F.col("offset"), "may_repeat": row_count > 1}
        )
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise if a quality or freshness report has a fail or error status. Warnings are ignored."""
    failed_count = report.filter(F.col("status").isin(FAIL, ERROR)).count()
    if failed_count:
        raise ChecksFailedError(f"{failed_count} of the checks failed")


def source_freshness(
    tables: Mapping[str, DataFrame], rules: Sequence[FreshnessRule], as_of: datetime
) -> DataFrame:
    """Return the age of each table's latest row at `as_of`, with its freshness status."""
    age = hours_between(F.col("newest_at"), timestamp_ntz_literal(as_of))
    return union_all(
        tables[rule.table]
        .agg(F.max(rule.column).alias("newest_at"))
        .select(
            F.lit(rule.table).alias("table_name"),
            "newest_at",
            age.alias("age_hours"),
            F.lit(rule.warn_after_hours).alias("warn_after_hours"),
            F.lit(rule.error_after_hours).alias("error_after_hours"),
            rule.rate(age).alias("status"),
        )
        for rule in rules
    )


def row_counts(tables: Mapping[str, DataFrame], count_column: str) -> DataFrame:
    """Return the row count of each table in `count_column`."""
    return union_all(
        with_label_columns(df.agg(F.count("*").alias(count_column)), table_name=table)
        for table, df in tables.items()
    )


def reconcile_row_counts(
    sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare source and target row counts per table, and report the target's column count."""
    column_counts = F.create_map(
        *(
            F.lit(item)
            for name, df in targets.items()
            for item in (name, len(df.columns))
        )
    )
    counts = row_counts(sources, "rows_read").join(
        row_counts(targets, "rows_stored"), "table_name", "left"
    )
    return counts.withColumns(
        {
            "column_count": F.try_element_at(column_counts, "table_name"),
            "counts_match": F.col("rows_read").eqNullSafe(F.col("rows_stored")),
        }
    )
