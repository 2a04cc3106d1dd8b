"""SQL expressions that normalize payment attributes with multiple columns or inconsistent formatting."""

from collections.abc import Iterable

from annals.datasets import INVESTIGATOR_COLUMNS, PRODUCT_COLUMNS


def _distinct_values_sql(values: Iterable[str]) -> str:
    return f"array_except(array({', '.join(values)}), array(CAST(NULL AS string)))"


# The distinct products of a general payment, ignoring case and surrounding spaces.
PRODUCTS_SQL = f"array_remove({_distinct_values_sql(f'upper(trim({c}))' for c in PRODUCT_COLUMNS)}, '')"

# The distinct investigators of a research payment; PROFILE_IDS_SQL also includes its recipient.
INVESTIGATORS_SQL = _distinct_values_sql(INVESTIGATOR_COLUMNS)
PROFILE_IDS_SQL = _distinct_values_sql(("profile_id", *INVESTIGATOR_COLUMNS))

STATE_SQL = "upper(trim(recipient_state))"

DISPUTED_SQL = (
    "CASE lower(trim(dispute_status)) WHEN 'yes' THEN true WHEN 'no' THEN false END"
)

# The dataset that a removal notice refers to.
NOTICE_DATASET_SQL = "lower(trim(payment_type))"
