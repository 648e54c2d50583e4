"""Spare-part attributes and recommended quantities of classified BOM lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import parse_integer
from martwright.functions.text import decode
from martwright.operators.joins import join_dimension
from martwright.plans.boms.lines import (
    LINE_KEY,
    class_key,
    has_material,
    get_latest_versions,
)
from martwright.plans.rules import DEFAULT_RULES, EQUIPMENT_BOM, MartRules
from martwright.sources.landing import Landing


class SpareAttribute(NamedTuple):
    """An ERP attribute code, its label in the mart and its column in the attribute matrix."""

    code: int
    text: str
    column: str


# The spare-part attributes as the ERP defines them. There is no attribute 8.
SPARE_ATTRIBUTES = (
    SpareAttribute(
        444, "Spare Parts Attribute 1 = Operation Consumables", "operation_consumables"
    ),
    SpareAttribute(
        409, "Spare Parts Attribute 2 = Operation Back-up", "operation_backup"
    ),
    SpareAttribute(
        524,
        "Spare Parts Attribute 3 = Maintenance consumable",
        "maintenance_consumable",
    ),
    SpareAttribute(
        518, "Spare Parts Attribute 4 = Replacement Parts", "replacement_parts"
    ),
    SpareAttribute(
        477, "Spare Parts Attribute 5 = Contingency Parts", "contingency_parts"
    ),
    SpareAttribute(529, "Spare Parts Attribute 6 = Capital Spares", "capital_spares"),
    SpareAttribute(16648, "Spare Parts Attribute 7", "attribute_7"),
    SpareAttribute(16649, "Spare Parts Attribute 9", "attribute_9"),
)


def get_classified_objects(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct spares-class objects (``cuobj``) of equipment BOM lines, by class key (``objek``)."""
    return (
        landing.source("INOB")
        .filter(
            F.col("objek").startswith(EQUIPMENT_BOM)
            & (parse_integer("klart") == rules.class_type)
        )
        .select("objek", "cuobj", "klart")
        .distinct()
    )


def build_line_classification(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Left join classified objects to their attributes with a recommended quantity of at least one.

    The class type is joined as a string, so '023' does not match '23'. An unknown attribute code produces
    a null ``attribute`` and keeps its quantity.
    """
    labels_by_code = {attribute.code: attribute.text for attribute in SPARE_ATTRIBUTES}
    attribute_values = (
        landing.source("AUSP")
        .filter(F.col("atflv") >= 1)
        .select(
            F.col("objek").alias("cuobj"),
            "klart",
            decode(parse_integer("atinn").try_cast("int"), labels_by_code).alias(
                "attribute"
            ),
            F.col("atflv").alias("recommended_qty"),
        )
        .distinct()
    )
    return join_dimension(
        get_classified_objects(landing, rules), attribute_values, ["cuobj", "klart"]
    ).select("objek", "cuobj", "klart", "attribute", "recommended_qty")


def build_attribute_matrix(classification: DataFrame) -> DataFrame:
    """Pivot to one row per class key, with a column for each attribute's maximum recommended quantity."""
    return (
        classification.groupBy("objek")
        .pivot("attribute", [attribute.text for attribute in SPARE_ATTRIBUTES])
        .agg(F.max("recommended_qty"))
        .toDF("objek", *(attribute.column for attribute in SPARE_ATTRIBUTES))
    )


def find_class_key_collisions(
    lines: DataFrame, classified_objects: DataFrame
) -> DataFrame:
    """Find class keys from :func:`get_classified_objects` that multiple lines map to and share attributes through."""
    collisions = (
        get_latest_versions(lines, ["idnrk", "clszu"])
        .filter("clszu IS NOT NULL")
        .groupBy(class_key().alias("class_key"))
        .agg(
            F.count_distinct(*LINE_KEY).alias("line_count"),
            F.count_distinct(F.when(has_material(), F.col("idnrk"))).alias(
                "material_count"
            ),
        )
        .filter("line_count > 1")
    )
    object_counts = classified_objects.groupBy(F.col("objek").alias("class_key")).agg(
        F.count_distinct("cuobj").alias("object_count")
    )
    return collisions.join(object_counts, "class_key")
