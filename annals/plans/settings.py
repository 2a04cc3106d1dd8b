"""Persist load settings as table properties so that all later jobs use them.

A ``Dataset`` only provides the initial settings for a new table. After the first load, the table's stored renames,
types and multiline mode take precedence. Changing settings that existing rows depend on requires a migration.
"""

from dataclasses import replace

from pyspark.sql.types import StructType

from annals.datasets import DATASETS, ColumnTypes, Dataset
from annals.sinks.table import SchemaConflict, Table

_SETTINGS_PROPERTY = "load"


def get_stored_dataset(table: Table) -> Dataset | None:
    """Return the table's dataset with its stored settings, or None if no settings have been saved."""
    settings = table.properties().get(_SETTINGS_PROPERTY)
    if settings is None:
        return None
    settings = {**settings, "types": ColumnTypes.by_name(settings["types"])}
    matches = [dataset for dataset in DATASETS if dataset.name == settings["name"]]
    return replace(matches[0], **settings) if matches else Dataset(**settings)


def apply_stored_settings(
    table: Table, dataset: Dataset | None = None, multiline: bool | None = None
) -> Dataset:
    """Resolve the load settings, preferring the table's stored values and falling back to the dataset's.

    A dataset can still declare renames and types for new columns. Renaming an existing column this way
    is rejected because it would split its values across two names. ``multiline`` overrides
    the mode for this load and all later ones.
    """
    stored = get_stored_dataset(table)
    if stored is None and dataset is None:
        raise LookupError(
            f"{table.location} has no load settings yet, so its dataset must be given"
        )
    if stored and dataset:
        existing_columns = (table.schema() or StructType()).names
        new_renames = {
            old: new
            for old, new in dataset.renames.items()
            if old not in stored.renames and old != new
        }
        if conflicts := sorted(new_renames.keys() & existing_columns):
            raise SchemaConflict(
                f"{table.location} has stored rows with {conflicts}. Migrate it to rename them."
            )
        renames = {
            old: new if new in existing_columns else stored.renames.get(new, new)
            for old, new in new_renames.items()
        }
        types = {
            name: data_type
            for name, data_type in dataset.types.named().items()
            if name not in existing_columns
        }
        dataset = replace(
            dataset,
            renames={**renames, **stored.renames},
            types=ColumnTypes.by_name(types | stored.types.named()),
            amount=stored.amount,
            multiline=stored.multiline,
        )
    resolved = dataset or stored
    return resolved if multiline is None else replace(resolved, multiline=multiline)


def to_table_properties(dataset: Dataset) -> dict:
    """Serialize a dataset's settings as table properties."""
    settings = {
        name: getattr(dataset, name)
        for name in ("name", "prefix", "amount", "multiline")
    }
    return {
        _SETTINGS_PROPERTY: {
            **settings,
            "renames": dict(dataset.renames),
            "types": dataset.types.named(),
        }
    }


def save_settings(table: Table, dataset: Dataset, schema: StructType) -> None:
    """Save the settings and schema for rows that are about to be written.

    Saving them first keeps the table's rows consistent with its settings. Rows prepared without
    ``apply_stored_settings`` would undo the table's renames and are rejected.
    """
    if apply_stored_settings(table, dataset).renames != dataset.renames:
        raise SchemaConflict(
            f"These rows lack renames that {table.location} was loaded with"
        )
    table.grow_schema(schema, **to_table_properties(dataset))
