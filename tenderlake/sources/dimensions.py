"""Lookup expressions for the law, stage and method dimensions.

These tables are small. Each is collected once, up to a row limit, and inlined as literals, so
resolving a label needs neither a shuffle nor a join on a low-cardinality key. Larger tables fall
back to an equivalent subquery, which Spark plans as a join.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    lit,
    lower,
    sort_array,
    when,
)

from tenderlake.functions.fields import fold_stage_alias
from tenderlake.functions.text import WHITE_SPACE, is_blank
from tenderlake.sources.schemas import LAWS, METHOD_CODES, METHODS, STAGES, Table
from tenderlake.vocabulary import STAGE_ALIASES

MAX_LITERAL_ROWS = 1_000


def _lookup_in_literal_map(mapping: Mapping, key: Column, value_type: str) -> Column:
    if not mapping:
        return lit(None).cast(value_type)
    literal_map = create_map(
        *[lit(item) for entry in mapping.items() for item in entry]
    )
    return literal_map[key].cast(value_type)


class Dimensions:
    """Lookups between labels and ids. An unknown or null key returns null.

    Duplicate labels resolve to the lowest id.
    """

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = read
        self._first_rows = {}

    def _rows(self, table: Table) -> list[Row] | None:
        """Return the table's rows sorted by key, or None if there are too many to inline."""
        if table.name not in self._first_rows:
            self._first_rows[table.name] = self._read(table).take(MAX_LITERAL_ROWS + 1)
        rows = self._first_rows[table.name]
        if len(rows) > MAX_LITERAL_ROWS:
            return None
        return sorted(rows, key=lambda row: [row[name] for name in table.key])

    def _entries(self, table: Table, key: Column | str, value: str) -> DataFrame:
        # The alias hides the table's own column names, which would shadow the outer query's.
        return (
            self._read(table)
            .select(key, value)
            .toDF("entry_key", "entry_value")
            .alias("entry")
        )

    def _lookup(self, table: Table, key: str, value: str, lookup_key: Column) -> Column:
        rows = self._rows(table)
        if rows is None:
            matched = self._entries(table, key, value).filter(
                col("entry_key") == lookup_key.outer()
            )
            return matched.select(F.min("entry_value")).scalar()
        mapping = {row[key]: row[value] for row in reversed(rows)}
        return _lookup_in_literal_map(mapping, lookup_key, table.types[value])

    def has_id(self, table: Table, lookup_id: Column) -> Column:
        """Check whether the id exists in a dimension table."""
        [key], rows = table.key, self._rows(table)
        if rows is None:
            return self._lookup(table, key, key, lookup_id).isNotNull()
        return lookup_id.isin([row[key] for row in rows])

    def labels(self, table: Table) -> Column:
        """Return the distinct law or stage labels as an array."""
        [_, label], rows = table.columns, self._rows(table)
        if rows is None:
            return self._read(table).agg(collect_set(label)).scalar()
        return lit(sorted({row[label] for row in rows})).cast("array<string>")

    def law(self, law_id: Column) -> Column:
        return self._lookup(LAWS, "law_id", "law", law_id)

    def law_id(self, law: Column) -> Column:
        return self._lookup(LAWS, "law", "law_id", law)

    def stage(self, stage_id: Column) -> Column:
        return self._lookup(STAGES, "stage_id", "stage", stage_id)

    def stage_id(self, stage: Column) -> Column:
        """Look up a stage id by canonical name or alias."""
        rows = self._rows(STAGES)
        if rows is None:
            return self._lookup(STAGES, "stage", "stage_id", fold_stage_alias(stage))
        ids_by_name = {row.stage: row.stage_id for row in reversed(rows)}
        ids_by_alias = {
            alias: ids_by_name.get(name) for alias, name in STAGE_ALIASES.items()
        }
        return _lookup_in_literal_map(ids_by_name | ids_by_alias, stage, "bigint")

    def method_family(self, method_id: Column) -> Column:
        return self._lookup(METHODS, "method_id", "method_family", method_id)

    def method_alias(self, method_id: Column) -> Column:
        return self._lookup(METHODS, "method_id", "alt_name", method_id)

    def method_id(self, lower_case_name: Column) -> Column:
        """Return the lowest id whose non-blank alias is a substring of the method name."""
        rows = self._rows(METHODS)
        if rows is None:
            aliases = self._entries(METHODS, lower("alt_name"), "method_id")
            aliases = aliases.filter(~is_blank("entry_key"))
            matched = aliases.filter(lower_case_name.outer().contains(col("entry_key")))
            return matched.select(F.min("entry_value")).scalar()
        match_exprs = [
            when(lower_case_name.contains(row.alt_name.lower()), row.method_id)
            for row in rows
            if (row.alt_name or "").strip(WHITE_SPACE)
        ]
        return coalesce(*match_exprs, lit(None)).cast("bigint")

    def code_families(self, law: Column, method_code: Column) -> Column:
        """Return the method families that a portal method code maps to under the given law."""
        lookup_key = concat(law, lit("\n"), method_code)
        rows = self._rows(METHOD_CODES)
        if rows is None:
            dimension_key = concat("law", lit("\n"), "method_code")
            codes = self._entries(METHOD_CODES, dimension_key, "method_family")
            matched = codes.filter(col("entry_key") == lookup_key.outer())
            return matched.select(sort_array(collect_list("entry_value"))).scalar()
        families = defaultdict(list)
        for row in rows:
            families[f"{row.law}\n{row.method_code}"].append(row.method_family)
        return _lookup_in_literal_map(families, lookup_key, "array<string>")
