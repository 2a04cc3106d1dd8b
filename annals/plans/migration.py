"""Schema migration: apply column renames and type changes to a table without its source files.

The migrated table matches a fresh load with the new settings, which are saved to the table.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.datasets import EXACT_AMOUNT_COLUMN, INTERNAL_COLUMNS, ColumnTypes, Dataset
from annals.functions.conversions import conversion_sql, literal, money_sql, quoted
from annals.plans.settings import to_table_properties, apply_stored_settings
from annals.runtime import local_frame
from annals.sinks.catalog import republish
from annals.sinks.table import SchemaConflict, Table

_REPORT_SCHEMA = (
    "column_name string, new_name string, old_type string, new_type string, "
    "filled bigint, unreadable bigint, overruled bigint"
)


class Migration:
    """A planned set of column renames and type changes. No data is read or written until requested.

    A renamed column takes the type declared for its new name, or else keeps its own. If the new name
    already exists, the columns are coalesced and the existing one takes precedence. Strings are converted
    as in a load, and int can be widened to double. Other type changes need the source text and are rejected,
    as are changes to lineage columns. ``dataset`` is only required if the table has no stored settings.
    """

    def __init__(
        self,
        table: Table,
        renames: Mapping[str, str],
        types: ColumnTypes,
        dataset: Dataset | None = None,
    ):
        if reserved := sorted(
            {*renames, *renames.values(), *types.declared}
            & {*INTERNAL_COLUMNS, *table.partition_by}
        ):
            raise SchemaConflict(
                f"{reserved} are the table's own columns, which no migration changes"
            )
        self.table = table
        current = apply_stored_settings(table, dataset)
        self._held = {
            field.name: field.dataType.simpleString() for field in table.schema() or ()
        }
        # Keep chained renames idempotent: after {a: b, b: c}, column b is the former a and must not be renamed again.
        applied = {
            old for old, new in renames.items() if current.renames.get(old) == new
        } & {*current.renames.values()}
        renames = {
            old: new
            for old, new in renames.items()
            if old not in applied and old != new
        }
        self._sources = defaultdict(list)
        for name in self._held:
            self._sources[renames.get(name, name)].insert(
                len(self._held) if name in renames else 0, name
            )
        current_types = current.types.named() | {
            name: dtype
            for name, dtype in self._held.items()
            if name not in INTERNAL_COLUMNS
        }
        inherited_types = {
            renames[name]: dtype
            for name, dtype in current_types.items()
            if name in renames and dtype != "string"
        }
        self._types = (
            inherited_types
            | {
                name: dtype
                for name, dtype in current_types.items()
                if name not in renames
            }
            | types.named()
        )
        self.dataset = replace(
            current,
            renames=renames
            | {old: renames.get(new, new) for old, new in current.renames.items()},
            types=ColumnTypes.by_name(self._types),
            amount=renames.get(current.amount, current.amount),
        )
        self._values = {
            name: {source: self._converted(source, name) for source in sources}
            for name, sources in self._sources.items()
            if sources != [name] or self._type_of(name) != self._held[name]
        }

    def preview(self) -> DataFrame:
        """Report each changed column's non-null count and how many values would be lost.

        A value is ``unreadable`` if it cannot be converted to the new type, or ``overruled`` if its row already
        has a different value in the target column. Runs in a single pass over only the affected columns.
        """
        if not self._values:
            return local_frame(self.table.spark, [], _REPORT_SCHEMA)
        stats_exprs = [
            f"""struct({', '.join(map(literal, (source, name, self._held[source], self._type_of(name))))},
                count({quoted(source)}), count({quoted(source)}) - count({cast_sql}),
                count_if({cast_sql} != coalesce({', '.join(casts.values())})))"""
            for name, casts in self._values.items()
            for source, cast_sql in casts.items()
            if (source, self._held[source]) != (name, self._type_of(name))
        ]
        stats_sql = ", ".join(
            f"CAST({expr} AS struct<{_REPORT_SCHEMA}>)" for expr in stats_exprs
        )
        return (
            self.table.read()
            .agg(F.expr(f"array({stats_sql}) AS figures"))
            .select(F.inline("figures"))
        )

    def rows(self) -> DataFrame:
        """Return the migrated rows as a single projection over the table."""
        columns = {name: quoted(name) for name in self._sources}
        columns |= {
            name: f"coalesce({', '.join(casts.values())})"
            for name, casts in self._values.items()
        }
        if EXACT_AMOUNT_COLUMN in columns and self.dataset.amount in self._values:
            # Derive the exact amount from the source that coalesce selects, while its text is still available.
            when_clauses = " ".join(
                f"WHEN {cast_sql} IS NOT NULL THEN {money_sql(f'string({quoted(source)})')}"
                for source, cast_sql in self._values[self.dataset.amount].items()
            )
            columns[EXACT_AMOUNT_COLUMN] = (
                f"coalesce({EXACT_AMOUNT_COLUMN}, CASE {when_clauses} END)"
            )
        return self.table.read().selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
        )

    def apply(self) -> None:
        """Rewrite the table if an existing column changes, and save the new settings in the same step."""
        self.table.finish_rewrite()
        if self._values:
            self.table.rewrite(self.rows(), **to_table_properties(self.dataset))
        else:
            self.table.grow_schema(
                self.table.read().schema, **to_table_properties(self.dataset)
            )

    def _type_of(self, name: str) -> str:
        return (
            self._held[name]
            if name in INTERNAL_COLUMNS
            else self._types.get(name, "string")
        )

    def _converted(self, source: str, target: str) -> str:
        old_type = self._held[source]
        new_type = self._type_of(target)
        if old_type == new_type or (old_type, new_type) == ("int", "double"):
            return f"CAST({quoted(source)} AS {new_type})"
        if old_type != "string" or self.dataset.types.of(target) != new_type:
            raise SchemaConflict(
                f"The stored {old_type} column {source} cannot become {new_type} without its source files"
            )
        return conversion_sql(source, new_type)


def migrate_table(
    table: Table,
    renames: Mapping[str, str],
    types: ColumnTypes = ColumnTypes(),
    dataset: Dataset | None = None,
) -> DataFrame:
    """Apply a ``Migration``, update the table's catalog entries and return the migration preview.

    No rows are lost on failure: the table is either unchanged, or readable with the new schema until
    the next call completes the rewrite. The migration is idempotent.
    """
    migration = Migration(table, renames, types, dataset)
    report = local_frame(table.spark, migration.preview().collect(), _REPORT_SCHEMA)
    migration.apply()
    republish(table)
    return report
