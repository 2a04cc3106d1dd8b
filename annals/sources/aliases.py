"""Path aliases for files that Spark's readers skip as hidden.

Spark's hidden-file filter cannot be disabled. However, Hadoop's ViewFs can mount a file under another
name, and the mount table can be passed as read options. The file is then split and read in place by the
JVM like any other: nothing is copied, linked or renamed.
"""

import hashlib
import re
from collections.abc import Mapping
from urllib.parse import quote

_TABLE_PREFIX = "annals-"


def is_hidden(file_name: str) -> bool:
    """Return whether Spark's readers would silently skip the file."""
    base_name = file_name.rpartition("/")[2]
    return base_name.startswith(("_", ".")) or base_name.endswith("._COPYING_")


def alias_for(file_name: str) -> str:
    """Hex-encode a file name as a non-hidden alias, keeping the extension Spark uses to select a codec."""
    return file_name.encode().hex() + re.search(r"(\.[a-z0-9]+)?\Z", file_name)[0]


def mount_aliases(uris_by_alias: Mapping[str, str]) -> tuple[list[str], dict[str, str]]:
    """Return the ViewFs paths and mount table options for a mapping of alias paths to fully qualified URIs.

    Alias paths must be lowercase because they are part of the option keys, which reach executors lowercased.
    """
    mount_table = (
        _TABLE_PREFIX
        + hashlib.sha256(repr(sorted(uris_by_alias.items())).encode()).hexdigest()[:32]
    )
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": quote(uri, safe="/:@")
        for alias, uri in uris_by_alias.items()
    }
    return [f"viewfs://{mount_table}/{alias}" for alias in uris_by_alias], options


def real_name_sql(path_sql: str, fallback_sql: str) -> str:
    """Build SQL that decodes the original file name from an alias path, using ``fallback_sql`` for other paths."""
    decoded_sql = f"decode(unhex(split_part(substring_index({path_sql}, '/', -1), '.', 1)), 'UTF-8')"
    return f"IF(startswith({path_sql}, 'viewfs://{_TABLE_PREFIX}'), {decoded_sql}, {fallback_sql})"
