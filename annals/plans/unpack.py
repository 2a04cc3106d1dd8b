"""Extract archives across multiple landing roots.

A member's *target* is its root, folder and name. When several archives contain the same target,
its source is the first readable member by archive name. Members are distributed across tasks by size,
streamed to a temporary file and renamed once their checksum is verified, so a partial file never appears
at the final path. Each target's window partition has one row per archive in that root that contains it.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.operators.skew import repartition_by_size
from annals.runtime import checkpoint_with_metrics
from annals.sources.archives import find_archives, list_members, route_archives
from annals.sources.file_tasks import run_task, unpack_members
from annals.sources.landing import list_landing_roots, list_unpacked_files

TARGET_KEYS = ("root_id", "folder", "member")

_TARGET_WINDOW = f"PARTITION BY {', '.join(TARGET_KEYS)}"

# Estimated cost per member in bytes, with 64 KiB for opening it. Capped because a corrupt ZIP directory can report any size.
_COST_SQL = f"IF(examine, least(size_bytes, {1 << 40}) + {64 << 10}, 0)"


def unpack_archives(
    spark: SparkSession, landing: str, denied: Collection[str] = ()
) -> DataFrame:
    """Extract missing files, leave existing files untouched, and report on every member.

    The ``status`` is ``extracted``, ``skipped``, ``rejected`` for a path that would escape its
    folder, or ``unreadable``. A bad archive or member does not stop the others.
    """
    candidates = _list_candidates_with_disk_size(
        list_landing_roots(spark, landing), denied
    )
    members = extract_members(candidates, examine="size_before IS NULL", wanted="true")
    return members.selectExpr(
        "root_id",
        "archive_name",
        "member",
        "folder",
        """CASE WHEN NOT opened THEN 'unreadable'
                WHEN NOT safe THEN 'rejected'
                WHEN size_before IS NOT NULL THEN 'skipped'
                WHEN unpacked_bytes IS NULL THEN 'unreadable'
                WHEN supplies THEN 'extracted'
                ELSE 'skipped' END AS status""",
        "IF(supplies, unpacked_bytes, NULL) AS bytes_written",
    )


def finish_unpacking(
    spark: SparkSession, landing: str, denied: Collection[str] = ()
) -> DataFrame:
    """Resume an interrupted extraction by adding missing files and rewriting those of the wrong size.

    Returns one row per target, with an ``action`` of ``added``, ``rewritten`` or ``kept``.
    """
    members = restore_members(list_landing_roots(spark, landing), denied)
    return members.filter("supplies").selectExpr(
        *TARGET_KEYS,
        "archive_name",
        """CASE WHEN size_before IS NULL THEN 'added'
                WHEN size_before = size_bytes THEN 'kept'
                ELSE 'rewritten' END AS action""",
        "size_before",
        "size_bytes AS size_after",
    )


def pending_members(
    spark: SparkSession, landing: str, denied: Collection[str] = ()
) -> DataFrame:
    """List the targets that do not exist yet. This dry run reads no member data and writes nothing."""
    candidates = _list_candidates_with_disk_size(
        list_landing_roots(spark, landing), denied
    )
    return (
        candidates.filter("safe AND size_before IS NULL")
        .groupBy(*TARGET_KEYS)
        .agg(
            *exprs(
                "min(archive_name) AS archive_name",
                "CAST(count(*) AS int) AS offers",
                "min_by(size_bytes, archive_name) AS size_bytes",
            )
        )
    )


def restore_members(
    roots: DataFrame,
    denied: Collection[str] = (),
    folder: str | None = None,
    keep_existing: bool = False,
) -> DataFrame:
    """Extract targets that are missing or differ in size from their source. See ``extract_members``.

    ``folder`` limits this to one folder. With ``keep_existing``, existing files are kept regardless of size.
    """
    candidates = _list_candidates_with_disk_size(roots, denied, folder)
    write_condition = (
        "size_before IS NULL"
        if keep_existing
        else "size_before IS DISTINCT FROM size_bytes"
    )
    return extract_members(candidates, examine="true", wanted=write_condition)


def list_candidate_members(routed_archives: DataFrame) -> DataFrame:
    """List the members of routed archives, flagging each as ``safe`` if its path stays inside its folder."""
    return list_members(routed_archives).selectExpr(
        "*",
        r"opened AND NOT member RLIKE r'^/|(^|/)\.\.(/|\z)' AS safe",
        "concat(root, '/', folder) AS directory",
    )


def extract_members(candidates: DataFrame, examine: str, wanted: str) -> DataFrame:
    """Select each target's source from the safe candidates matching ``examine``, and write it if it
    matches ``wanted``. Returns all candidates with ``unpacked_bytes`` and ``supplies`` added.

    The first archive by name is almost always the source, so its member is written during verification,
    while other candidates are only verified. A second pass writes fallbacks for members that failed.
    """
    first_archive_sql = f"min(IF(examine, archive_name, NULL)) OVER ({_TARGET_WINDOW})"
    flagged = candidates.selectExpr(
        "*", f"safe AND ({examine}) AS examine", f"({wanted}) AS wanted"
    )
    # Checkpoint the plan before writing, so a retry after executor loss cannot treat its own output as pre-existing.
    planned = flagged.selectExpr(
        "*", f"wanted AND archive_name <=> {first_archive_sql} AS write"
    )
    plan, cost_metrics = checkpoint_with_metrics(planned, **_cost_aggregates("true"))
    first_readable_sql = (
        f"min(IF(unpacked_bytes IS NULL, NULL, archive_name)) OVER ({_TARGET_WINDOW})"
    )
    is_fallback = "supplies AND wanted AND NOT write"
    members, cost_metrics = checkpoint_with_metrics(
        _unpack(plan, **cost_metrics).selectExpr(
            "*", f"archive_name <=> {first_readable_sql} AS supplies"
        ),
        **_cost_aggregates(is_fallback),
    )
    fallbacks = (
        members.filter(is_fallback)
        .drop("unpacked_bytes")
        .withColumn("write", F.lit(True))
    )
    if (
        cost_metrics.get("total")
        and _unpack(fallbacks, **cost_metrics).filter("unpacked_bytes IS NULL").count()
    ):
        raise OSError("An archive changed while it was being unpacked")
    return members.drop("examine", "wanted", "write")


def problems(members: DataFrame) -> DataFrame:
    """Return the archives and members that ``extract_members`` could not extract, each with its ``problem``."""
    return members.filter("unpacked_bytes IS NULL").selectExpr(
        "root_id",
        "archive_name",
        "member",
        "IF(opened AND NOT safe, 'unsafe', 'unreadable') AS problem",
    )


def _list_candidates_with_disk_size(
    roots: DataFrame, denied: Collection[str], folder: str | None = None
) -> DataFrame:
    """List candidate members of all archives, with the on-disk size of existing targets as ``size_before``."""
    routed_archives = route_archives(find_archives(roots), denied)
    candidates = list_candidate_members(
        routed_archives.filter(F.col("folder") == folder) if folder else routed_archives
    )
    existing_files = list_unpacked_files(roots).selectExpr(
        "root_id", "folder", "file_name AS member", "size_bytes AS size_before"
    )
    return candidates.join(existing_files, list(TARGET_KEYS), "left")


def _cost_aggregates(members: str) -> dict[str, str]:
    cost_sql = f"IF({members}, {_COST_SQL}, 0)"
    return {
        "total": f"coalesce(sum({cost_sql}), 0)",
        "largest": f"coalesce(max({cost_sql}), 0)",
    }


def _unpack(members: DataFrame, total: int = 0, largest: int = 0) -> DataFrame:
    repartitioned = repartition_by_size(
        members, _COST_SQL, ["archive_path", "member"], total, largest
    )
    sorted_members = repartitioned.sortWithinPartitions("examine", "archive_path")
    return run_task(sorted_members, unpack_members, "unpacked_bytes bigint")
