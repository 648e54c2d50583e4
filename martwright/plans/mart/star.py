"""The mart's star schema: additive facts and dimensions whose surrogate keys are stable across reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.fan_out import fan_out_join
from martwright.operators.joins import join_dimension
from martwright.operators.ordering import add_running_aggregates
from martwright.operators.skew import tune_shuffle_partitions
from martwright.operators.versions import deduplicate_by_precedence
from martwright.plans.boms.lines import (
    LINE_KEY,
    has_material,
    is_stock_item,
    get_active_alternatives,
)
from martwright.plans.mart.items import get_headers_in_scope, filter_landing_to_boms
from martwright.plans.materials.prices import get_material_prices
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.plans.texts import get_equipment_texts, get_material_texts
from martwright.session import run_concurrently
from martwright.sources.keyed import KeyedTable
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_table, replace_table

FACT_TABLE = "fact_bom_lines"
EQUIPMENT_TABLE = "dim_equipment"
MATERIAL_TABLE = "dim_material"

# Surrogate key for lines that have no material.
NO_MATERIAL_KEY = 0


def load_star(
    landing: Landing,
    structure: DataFrame,
    namespace: str,
    rules: MartRules = DEFAULT_RULES,
) -> None:
    """Upsert both dimensions and overwrite the fact table with one row per equipment and active line.

    Ties between line versions are broken by highest material number, then quantity. Dimensions are written before
    the facts and their rows are never deleted, so referential integrity holds even if the load is interrupted.
    """
    with tune_shuffle_partitions(
        landing.spark, landing.table("bom_lines").count(), hash_joins=True
    ):
        _load_star(landing, structure, namespace, rules)


def _load_star(
    landing: Landing, structure: DataFrame, namespace: str, rules: MartRules
) -> None:
    landing, headers = filter_landing_to_boms(
        landing, get_headers_in_scope(landing, structure, rules)
    )
    versions = landing.table("bom_lines").filter(
        is_stock_item() & F.col("stpoz").isNotNull()
    )
    latest_versions = deduplicate_by_precedence(
        versions, LINE_KEY, ["stpoz", "idnrk", "menge"]
    )
    active_lines = latest_versions.join(
        get_active_alternatives(landing.table("bom_status")),
        list(LINE_KEY),
        "left_semi",
    )
    lines = materialize(
        join_dimension(
            active_lines.drop("stpoz"),
            headers.select("stlnr").distinct(),
            "stlnr",
            "left_semi",
        )
    )

    labels = _get_max_text(get_equipment_texts(landing, rules), "equnr", "label")
    equipment_ids = (
        join_dimension(headers, lines.select("stlnr").distinct(), "stlnr", "left_semi")
        .select("equnr")
        .distinct()
    )
    equipment_updates = equipment_ids.join(labels, "equnr", "left")

    texts = _get_max_text(get_material_texts(landing, rules), "idnrk", "material_text")
    material_ids = lines.filter(has_material()).select("idnrk").distinct()
    material_updates = material_ids.join(texts, "idnrk", "left").join(
        get_material_prices(landing, rules), "idnrk", "left"
    )
    equipment_keys, material_keys = run_concurrently(
        landing.spark,
        lambda: upsert_dimension(
            equipment_updates, f"{namespace}.{EQUIPMENT_TABLE}", "equipment_key"
        ),
        lambda: upsert_dimension(
            material_updates, f"{namespace}.{MATERIAL_TABLE}", "material_key"
        ),
    )

    keyed_headers = materialize(
        join_dimension(headers, equipment_keys, "equnr").drop("equnr")
    )
    facts = fan_out_join(
        join_dimension(lines, material_keys, "idnrk"), keyed_headers, ["stlnr"]
    )
    facts = facts.select("equipment_key", *LINE_KEY, "material_key", "menge").fillna(
        {"material_key": NO_MATERIAL_KEY}
    )
    replace_table(facts, f"{namespace}.{FACT_TABLE}")


def _get_max_text(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Return the maximum text per key. Spark sorts to aggregate, and hashes sort faster than IDs sharing a prefix."""
    return (
        texts.groupBy(F.xxhash64(key), key)
        .agg(F.max(text).alias(text))
        .select(key, text)
    )


def upsert_dimension(updates: DataFrame, table_name: str, key: str) -> DataFrame:
    """Upsert rows into a dimension and return the mapping from natural key to surrogate ``key``.

    The first column of ``updates`` is the natural key. Existing rows keep their surrogate key and have their
    attributes overwritten. New rows get sequential keys after the current maximum, in natural key order.
    """
    natural_key = updates.columns[0]
    dimension = KeyedTable.open(
        table_name, updates.withColumn(key, F.lit(0).cast("bigint")), [natural_key]
    )
    updates, footprint = dimension.footprint(updates)
    max_key = dimension.read().agg(F.zeroifnull(F.max(key))).first()[0]
    existing_rows = dimension.read(footprint)
    new_rows = updates.join(existing_rows, natural_key, "left_anti").select(
        natural_key, F.lit(0).alias("everyone")
    )
    new_keys = add_running_aggregates(new_rows, ["everyone"], [natural_key]).select(
        natural_key, (F.col("position") + max_key).alias(key)
    )
    key_mapping = materialize(existing_rows.select(natural_key, key).union(new_keys))
    # The footprint is hash-based, so it may include rows outside this load, which must be preserved.
    dimension.replace(
        footprint,
        updates.join(key_mapping, natural_key).unionByName(
            existing_rows.join(updates, natural_key, "left_anti")
        ),
    )
    return key_mapping


def read_star(spark: SparkSession, namespace: str) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    tables = (FACT_TABLE, EQUIPMENT_TABLE, MATERIAL_TABLE)
    facts, equipment, materials = (
        read_table(spark, f"{namespace}.{table}") for table in tables
    )
    return join_dimension(
        join_dimension(facts, equipment, "equipment_key"), materials, "material_key"
    ).select(
        "equipment_key",
        "equnr",
        "label",
        *LINE_KEY,
        "material_key",
        "idnrk",
        "material_text",
        "list_price",
        "menge",
    )
