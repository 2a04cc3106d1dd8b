"""Payer entity resolution: canonical names and company families."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.datasets import GENERAL
from annals.functions.aggregates import arg_max, exprs
from annals.functions.payments import PRODUCTS_SQL
from annals.operators.components import connected_components
from annals.operators.frames import union_datasets, union_all
from annals.operators.skew import Lookup, salted_join
from annals.runtime import checkpoint, new_shared_path
from annals.sinks.table import Snapshot
from annals.sources.records import read_all_payments

# Stop words for payer names, such as legal suffixes and industry terms, that do not identify a company.
GENERIC_WORDS = (
    "AG BIOLOGICS CO COMPANY CORP CORPORATION DEVICES GMBH GROUP HOLDINGS INC LABORATORIES LABS "
    "LIMITED LLC LP LTD MEDICAL PHARMA PHARMACEUTICALS PLC SA SURGICAL THE"
).split()

# Thresholds for treating shared products or recipients as evidence that two payers are one company:
# a minimum count, and a minimum fraction of the smaller payer's items.
MIN_SHARED_ITEMS = 2
MIN_OVERLAP = 0.3

# Payers with at most this many products are indexed by product pairs during candidate generation.
_SMALL_PRODUCT_COUNT = 64


def summarize_payer_names(records: Mapping[str, DataFrame]) -> DataFrame:
    """Return each payer's most frequent name, name variant counts, row count and year range."""
    name_variants = (
        union_datasets(
            records, "payer_id", "nullif(trim(payer_name), '') AS name", "year"
        )
        .filter("payer_id IS NOT NULL")
        .groupBy("payer_id", "name")
        .agg(
            *exprs(
                "count(*) AS found", "min(year) AS first_year", "max(year) AS last_year"
            )
        )
    )
    normalized_name_sql = r"regexp_replace(upper(name), r'[^\p{L}\p{Nd}]', '')"
    return name_variants.groupBy("payer_id").agg(
        arg_max("payer_name", "name", by="found"),
        *exprs(
            "count(name) AS spellings",
            f"count(DISTINCT {normalized_name_sql}) AS distinct_names",
            "sum(found) AS row_count",
            "min(first_year) AS first_year",
            "max(last_year) AS last_year",
        ),
    )


def assign_payer_families(records: Mapping[str, DataFrame]) -> DataFrame:
    """Assign each payer a ``family_id`` (the family's minimum payer ID), family name and family size.

    No single signal is sufficient, since unrelated companies share brand names, product names and
    customers. Two payers are linked if they have the same brand and either share a product or meet
    the recipient overlap threshold, or if they meet both the product and recipient overlap thresholds.
    Families are the connected components of these links.
    """
    tokens_sql = (
        r"split(trim(regexp_replace(upper(payer_name), r'[^\p{L}\p{Nd}]+', ' ')), ' ')"
    )
    stop_words_sql = ", ".join(f"'{word}'" for word in GENERIC_WORDS)
    brand_sql = f"nullif(array_join(array_except({tokens_sql}, array({stop_words_sql})), ' '), '')"
    payers = checkpoint(
        summarize_payer_names(records).selectExpr(
            "payer_id", "payer_name", "row_count", f"{brand_sql} AS brand"
        )
    )
    components = connected_components(
        _build_payer_links(records, payers)
    ).withColumnRenamed("node", "payer_id")
    members = checkpoint(
        payers.join(components, "payer_id", "left").withColumn(
            "family_id", F.expr("coalesce(root, payer_id)")
        )
    )
    families = members.groupBy("family_id").agg(
        arg_max("family_name", "payer_name", by="row_count"),
        F.expr("count(*) AS family_size"),
    )
    return salted_join(members, families, ["family_id"], spread_by=["payer_id"]).select(
        "payer_id", "payer_name", "family_id", "family_name", "family_size"
    )


def canonical_payer_names(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a table with one canonical name per payer, chosen from the variants in all three datasets."""
    table = Snapshot(spark, output_path or new_shared_path(spark, "payers"))
    table.replace(summarize_payer_names(read_all_payments(spark, data_dir)))
    return table.read()


def group_payer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payer IDs into company families by names, products and recipients."""
    return assign_payer_families(read_all_payments(spark, data_dir))


def _build_payer_links(
    records: Mapping[str, DataFrame], payers: DataFrame
) -> DataFrame:
    """Build enough edges to put every pair of matching payers in the same connected component.

    Payers with the same brand and product all match, so each only needs an edge to the minimum payer ID.
    ``_find_candidate_pairs`` generates the remaining candidates with no false negatives. Their overlap is
    then verified exactly, products first, since a payer has far fewer products than recipients.
    """
    products = records[GENERAL.name].selectExpr(
        "payer_id", "'product' AS kind", f"explode({PRODUCTS_SQL}) AS item"
    )
    recipients = union_datasets(
        records, "payer_id", "'person' AS kind", "profile_id AS item"
    )
    items = checkpoint(
        union_all([products, recipients.drop("dataset")]).dropna().distinct()
    )
    item_counts = items.groupBy("payer_id").agg(
        *exprs(
            "count_if(kind = 'product') AS products",
            "count_if(kind = 'person') AS people",
        )
    )
    payer_stats = checkpoint(
        payers.join(item_counts, "payer_id").select(
            "payer_id", "brand", "products", "people"
        )
    )
    enriched = checkpoint(
        Lookup(payer_stats, ["payer_id"])
        .join(items)
        .filter("kind = 'product' OR brand IS NOT NULL")
    )

    brand_products = enriched.filter("kind = 'product' AND brand IS NOT NULL")
    min_payer_ids = brand_products.groupBy("brand", "item").agg(
        F.expr("min(payer_id) AS partner")
    )
    product_links = salted_join(
        brand_products, min_payer_ids, ["brand", "item"]
    ).select("payer_id", "partner")

    # Candidates need product overlap across brands, or recipient overlap within a brand.
    scoped_items = enriched.selectExpr(
        "payer_id",
        "kind",
        "item",
        "IF(kind = 'product', '', brand) AS scope",
        "IF(kind = 'product', products, people) AS size",
    )
    pairs = checkpoint(_find_candidate_pairs(scoped_items))
    product_matches = _filter_pairs_by_overlap(
        pairs.filter("kind = 'product'"),
        items.filter("kind = 'product'"),
        payer_stats,
        "products",
    )
    candidates = product_matches.union(pairs.filter("kind = 'person'").drop("kind"))
    return product_links.union(
        _filter_pairs_by_overlap(
            candidates, items.filter("kind = 'person'"), payer_stats, "people"
        )
    )


def _required_overlap_sql(size_col: str) -> str:
    return f"greatest({MIN_SHARED_ITEMS}, ceil({MIN_OVERLAP} * {size_col}))"


def _find_candidate_pairs(payer_items: DataFrame) -> DataFrame:
    """Pair each payer with equal or larger payers that could meet the overlap threshold per ``kind`` and scope.

    Uses prefix filtering: a partner that shares n of a payer's items must share one outside that payer's
    n - 1 most frequent items. Those are excluded from the probe side, so a product or recipient common
    to all payers generates no pairs.

    Unrelated payers often share a single product name, and such pairs grow quadratically with the number
    of payers. A partner with few products must therefore also share a ``second`` product that is at least
    as frequent as the first.
    """
    item_keys = ["kind", "scope", "item"]
    frequencies = (
        payer_items.groupBy(*item_keys)
        .agg(F.expr("count(*) AS reach"))
        .filter("reach > 1")
    )
    shared_items = checkpoint(salted_join(payer_items, frequencies, item_keys))
    # Rank items in buckets of equal frequency to limit skew: one payer may have a third of all items.
    cumulative_count_sql = "sum(count(*)) OVER (PARTITION BY payer_id, kind ORDER BY reach DESC) AS as_wide"
    buckets = shared_items.groupBy("payer_id", "kind", "size", "reach").agg(
        F.expr(cumulative_count_sql)
    )
    prefix_buckets = buckets.filter(
        f"as_wide >= {_required_overlap_sql('size')}"
    ).select("payer_id", "kind", "reach")
    probes = Lookup(prefix_buckets, ["payer_id", "kind", "reach"]).join(
        shared_items, "semi"
    )

    has_few_products = f"kind = 'product' AND size <= {_SMALL_PRODUCT_COUNT}"
    second_items = shared_items.filter(has_few_products).selectExpr(
        "payer_id", "struct(reach, item) AS second"
    )

    def build_signatures(
        single_items: DataFrame, items_to_pair: DataFrame
    ) -> DataFrame:
        item_pairs = (
            items_to_pair.filter(has_few_products)
            .join(second_items, "payer_id")
            .filter("struct(reach, item) < second")
        )
        return single_items.withColumn("second", F.lit("")).unionByName(
            item_pairs.withColumn("second", F.col("second.item"))
        )

    join_keys = [*item_keys, "second"]
    partners = build_signatures(
        shared_items.filter(f"NOT ({has_few_products})"), shared_items
    ).selectExpr(*join_keys, "payer_id AS partner", "size AS partner_size")
    pairs = salted_join(build_signatures(probes, probes), partners, join_keys).filter(
        "size < partner_size OR size = partner_size AND payer_id < partner"
    )
    return pairs.select("payer_id", "partner", "kind").distinct()


def _filter_pairs_by_overlap(
    pairs: DataFrame, payer_items: DataFrame, payers: DataFrame, size_col: str
) -> DataFrame:
    """Return the pairs whose shared items meet the overlap threshold.

    ``size_col`` is the item count column in ``payers``. Only the smaller payer's items are looked up.
    """
    sizes = payers.selectExpr(
        "payer_id", f"struct({size_col} AS size, payer_id AS id) AS own"
    )
    pairs_with_sizes = salted_join(
        checkpoint(pairs.select("payer_id", "partner")), sizes, ["payer_id"]
    )
    pairs_with_sizes = salted_join(
        pairs_with_sizes, sizes.toDF("partner", "other"), ["partner"]
    )
    ordered_pairs = pairs_with_sizes.selectExpr(
        "least(own, other).id AS payer_id",
        "greatest(own, other).id AS partner",
        "least(own, other).size AS size",
    )
    items = payer_items.select("payer_id", "item")
    probes = salted_join(items, checkpoint(ordered_pairs.distinct()), ["payer_id"])
    matched_items = salted_join(
        probes, items.toDF("partner", "item"), ["partner", "item"], "semi"
    )
    overlap_counts = matched_items.groupBy("payer_id", "partner", "size").agg(
        F.expr("count(*) AS shared")
    )
    return overlap_counts.filter(f"shared >= {_required_overlap_sql('size')}").select(
        "payer_id", "partner"
    )
