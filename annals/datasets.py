"""File naming conventions and column types for the four published datasets."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

PERIOD_COLUMN = "src_file_date"
SOURCE_FILE_COLUMN = "src_file_name"
LOAD_DATE_COLUMN = "load_date"
LINEAGE_COLUMNS = (PERIOD_COLUMN, SOURCE_FILE_COLUMN, LOAD_DATE_COLUMN)

# Extra lineage columns for tables loaded from multiple landing roots and rows parsed from numbered lines.
SOURCE_ROOT_COLUMN = "src_root_id"
ROOT_GROUP_COLUMN = "src_root_group"
SOURCE_LINE_COLUMN = "src_line_id"

# Default load dates for the prior releases and the current release.
PRIOR_LOAD_DATE = date(2023, 7, 1)
CURRENT_LOAD_DATE = date(2024, 2, 1)

# Summing doubles loses precision, so each table also stores its main amount as a decimal.
# No source column can collide with this name, because normalized names never start with an underscore.
EXACT_AMOUNT_COLUMN = "_exact_amount"

# Row provenance columns, and the full set of columns that a table adds to the source schema.
PROVENANCE_COLUMNS = (
    *LINEAGE_COLUMNS,
    SOURCE_ROOT_COLUMN,
    ROOT_GROUP_COLUMN,
    SOURCE_LINE_COLUMN,
)
INTERNAL_COLUMNS = (*PROVENANCE_COLUMNS, EXACT_AMOUNT_COLUMN)


@dataclass(frozen=True)
class ColumnTypes:
    """Column names to cast, grouped by target type. All others remain strings; types are never inferred."""

    ints: Collection[str] = ()
    doubles: Collection[str] = ()
    dates: Collection[str] = ()

    @classmethod
    def by_name(cls, types: Mapping[str, str]) -> "ColumnTypes":
        """Build an instance from a mapping of column name to SQL type."""
        return cls(
            *(
                tuple(sorted(c for c in types if types[c] == sql_type))
                for sql_type in ("int", "double", "date")
            )
        )

    def named(self) -> dict[str, str]:
        """Return a mapping of each declared column to its SQL type."""
        return {column: self.of(column) for column in self.declared}

    def of(self, column: str) -> str:
        """Return a column's SQL type. For conflicting declarations, precedence is int, double, then date."""
        if column in self.ints:
            return "int"
        if column in self.doubles:
            return "double"
        return "date" if column in self.dates else "string"

    @property
    def declared(self) -> list[str]:
        return sorted({*self.ints, *self.doubles, *self.dates})


@dataclass(frozen=True)
class Dataset:
    """Configuration for one type of yearly source file and its target table.

    ``columns`` lists the current schema, though a load stores every column found in the source.
    ``former_columns`` maps legacy column names to current ones; legacy columns are only renamed
    if listed in ``renames``. ``amount`` is the column summed for totals. ``multiline`` allows
    line breaks inside quoted fields.
    """

    name: str
    prefix: str
    types: ColumnTypes
    columns: tuple[str, ...] = ()
    former_columns: Mapping[str, str] = field(default_factory=dict)
    amount: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    def with_renames(self, renames: Mapping[str, str]) -> "Dataset":
        """Return a copy that applies the given old-to-new column name mapping on load."""
        return replace(self, renames=dict(renames))


# File prefixes and column names as defined by the publisher.
GENERAL = Dataset(
    name="general",
    prefix="OP_DTL_GNRL_PGYR",
    types=ColumnTypes(
        ints=("number_of_payments_included_in_total_amount", "program_year"),
        doubles=("total_amount_of_payment_us_dollars",),
        dates=("date_of_payment", "payment_publication_date"),
    ),
    columns=(
        "change_type",
        "record_id",
        "recipient_type",
        "profile_id",
        "hospital_id",
        "recipient_name",
        "recipient_state",
        "recipient_specialty",
        "payer_id",
        "payer_name",
        "total_amount_of_payment_us_dollars",
        "date_of_payment",
        "number_of_payments_included_in_total_amount",
        "form_of_payment",
        "nature_of_payment",
        "product_name_1",
        "product_name_2",
        "product_name_3",
        "contextual_information",
        "dispute_status",
        "program_year",
        "payment_publication_date",
    ),
    former_columns={"physician_profile_id": "profile_id"},
    amount="total_amount_of_payment_us_dollars",
)

RESEARCH = Dataset(
    name="research",
    prefix="OP_DTL_RSRCH_PGYR",
    types=ColumnTypes(
        ints=("program_year",),
        doubles=("total_amount_of_payment_usdollars",),
        dates=("date_of_payment", "payment_publication_date"),
    ),
    columns=(
        "change_type",
        "record_id",
        "recipient_type",
        "profile_id",
        "hospital_id",
        "recipient_state",
        "payer_id",
        "payer_name",
        "total_amount_of_payment_usdollars",
        "date_of_payment",
        "study_id",
        "study_name",
        "investigator_1_profile_id",
        "investigator_2_profile_id",
        "investigator_3_profile_id",
        "context_of_research",
        "dispute_status",
        "program_year",
        "payment_publication_date",
    ),
    former_columns={
        "physician_profile_id": "profile_id",
        "amount": "total_amount_of_payment_usdollars",
    },
    amount="total_amount_of_payment_usdollars",
)

OWNERSHIP = Dataset(
    name="ownership",
    prefix="OP_DTL_OWNRSHP_PGYR",
    types=ColumnTypes(
        ints=("program_year",),
        doubles=("total_amount_invested_usdollars", "value_of_interest"),
        dates=("payment_publication_date",),
    ),
    columns=(
        "change_type",
        "record_id",
        "profile_id",
        "recipient_state",
        "payer_id",
        "payer_name",
        "total_amount_invested_usdollars",
        "value_of_interest",
        "terms_of_interest",
        "interest_held_by",
        "dispute_status",
        "program_year",
        "payment_publication_date",
    ),
    former_columns={"physician_profile_id": "profile_id"},
    amount="value_of_interest",
)

DELETED = Dataset(
    name="deleted",
    prefix="OP_REMOVED_DELETED_PGYR",
    types=ColumnTypes(ints=("program_year",)),
    columns=(
        "change_type",
        "record_id",
        "payment_type",
        "program_year",
        "payment_publication_date",
    ),
)

DATASETS = (GENERAL, RESEARCH, OWNERSHIP, DELETED)

PRODUCT_COLUMNS = tuple(
    name for name in GENERAL.columns if name.startswith("product_name_")
)
INVESTIGATOR_COLUMNS = tuple(
    name for name in RESEARCH.columns if name.startswith("investigator_")
)
