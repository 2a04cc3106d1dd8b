"""Reference SQL queries for cross-checking job results with DuckDB.

Each job's query is stored next to its module as ``<job>.sql``. It may use the views in
``sources/views.sql`` and the macros below, such as ``@money(column)``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from annals.datasets import DATASETS

_PREFIX_PATTERN = "^(?:" + "|".join(dataset.prefix for dataset in DATASETS) + ")"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_YEAR_SQL = rf"TRY_CAST(regexp_extract(?1, '{_PREFIX_PATTERN}(\d{{4}})', 1) AS INTEGER)"

_SQL_MACROS = {
    "dataset": "CASE WHEN contains(?1, '/') THEN NULL "
    + " ".join(f"WHEN starts_with(?1, '{d.prefix}') THEN '{d.name}'" for d in DATASETS)
    + " END",
    "year": _YEAR_SQL,
    "period": f"make_date({_YEAR_SQL}, 12, 31)",
    "release": rf"try_strptime(regexp_extract(?1, '{_PREFIX_PATTERN}\d{{4}}_P(\d{{8}})', 1), '%m%d%Y')::DATE",
    "int": r"TRY_CAST(regexp_extract(?1, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)",
    "double": rf"""CASE WHEN regexp_full_match(?1, '\s*({_NUMBER_PATTERN}[dD]?|NaN|[+-]?Infinity)\s*')
        THEN TRY_CAST(regexp_replace(?1, '[dD]\s*$', '') AS DOUBLE) END""",
    "money": rf"""CASE WHEN regexp_full_match(?1, '\s*{_NUMBER_PATTERN}\s*')
        THEN TRY_CAST(?1 AS DECIMAL(17, 2))::DECIMAL(18, 2) END""",
    "date": r"""CASE WHEN regexp_full_match(?1, '\d\d/\d\d/\d{4}') AND ?1 NOT LIKE '%/0000'
        THEN try_strptime(?1, '%m/%d/%Y')::DATE END""",
    "total": "coalesce(sum(?1), 0)::DECIMAL(38, 2)",
    "fields": r"""list_transform(
        regexp_extract_all(',' || ?1, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: nullif(
            IF(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f), ''))""",
    "normal": "nullif(lower(trim(regexp_replace(?1, '[^A-Za-z0-9]+', '_', 'g'), '_')), '')",
}


def build_check_sql(job: Callable) -> str | None:
    """Build the DuckDB query that reproduces a job's output, or return None if the job has no SQL file."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    views_sql = (Path(__file__).parent / "sources" / "views.sql").read_text()
    return re.sub(
        r"@(\w+)\(([^()]*)\)",
        lambda match: _SQL_MACROS[match[1]].replace("?1", match[2]),
        f"{views_sql}SELECT * FROM (\n{sql_path.read_text()})",
    )
