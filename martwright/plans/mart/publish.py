"""Deploy the spare-parts mart to a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import union_all
from martwright.operators.skew import tune_shuffle_partitions
from martwright.plans.equipment.master import get_model_families, publish_equipment_view
from martwright.plans.equipment.structure import build_equipment_structure
from martwright.plans.mart.items import bom_items
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing
from martwright.sources.tables import (
    create_namespace,
    publish_view,
    quote_name,
    read_table,
    replace_table,
    seed_table,
)

# The ERP stores the spare-parts class type both with and without a leading zero.
CLASS_CODES = ("023", "23")


def publish_mart(
    spark: SparkSession,
    landing_namespace: str,
    analytics_namespace: str,
    access_namespace: str,
    rules: MartRules = DEFAULT_RULES,
) -> None:
    """Create or replace the ``class_codes`` table in the analytics layer and the four views in the access layer.

    Each view is built from the previous one. ``v_equipment`` reads the landing tables directly. The next two
    views are backed by analytics tables so that queries do not traverse the hierarchy again. Every step
    overwrites its output, so a failed run can simply be rerun.
    """
    landing = Landing.in_namespace(spark, landing_namespace)
    create_namespace(spark, analytics_namespace)
    create_namespace(spark, access_namespace)

    def publish_table_and_view(df: DataFrame, name: str) -> DataFrame:
        table_name = f"{analytics_namespace}.mart_{name}"
        replace_table(df, table_name)
        return publish_view(
            spark, f"TABLE {quote_name(table_name)}", f"{access_namespace}.v_{name}"
        )

    class_codes_table = f"{analytics_namespace}.class_codes"
    seed_table(
        spark, class_codes_table, "klart string", [(code,) for code in CLASS_CODES]
    )
    publish_view(
        spark,
        f"TABLE {quote_name(class_codes_table)}",
        f"{access_namespace}.v_class_codes",
    )
    master = publish_equipment_view(spark, landing_namespace, access_namespace, rules)
    with tune_shuffle_partitions(
        spark, landing.table("equipment_versions").count(), hash_joins=True
    ):
        structure = publish_table_and_view(
            build_equipment_structure(
                master, get_model_families(landing, rules), rules
            ),
            "structure",
        )
    # Use sort-merge joins for the items, since sorted rows are faster to write and compress better.
    with tune_shuffle_partitions(spark, landing.table("bom_lines").count()):
        publish_table_and_view(bom_items(landing, structure, rules), "bom_items")


def build_mart_inventory(
    spark: SparkSession, analytics_namespace: str, access_namespace: str
) -> DataFrame:
    """Read each published object from the catalog and return its layer, row count and distinct key count."""
    namespaces = {"analytics": analytics_namespace, "access": access_namespace}
    objects = [
        ("class_codes", "analytics", "klart"),
        ("v_class_codes", "access", "klart"),
        ("v_equipment", "access", "equnr"),
        ("v_structure", "access", "equnr"),
        ("v_bom_items", "access", "equnr"),
    ]
    counts = [
        read_table(spark, f"{namespaces[layer]}.{name}").select(
            F.lit(name).alias("object_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, layer, key in objects
    ]
    return union_all(counts)
