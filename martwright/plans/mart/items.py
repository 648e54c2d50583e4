"""The mart's BOM items: every active line of every in-scope BOM, enriched with material and classification data.

A line is repeated for each of its alternatives, prices, attributes and valuation plants, so quantities must
not be summed over these rows. ``analysis.measure_join_fanout`` reports how much such sums would be inflated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.fan_out import (
    build_combined_lookup,
    fan_out_join,
    compute_mean_fan_out,
)
from martwright.operators.joins import PREFILTER_KEYS, join_dimension, prefilter_by_keys
from martwright.plans.boms.classification import build_line_classification
from martwright.plans.boms.lines import (
    BOM_TABLES,
    get_active_lines,
    class_key,
    is_stock_item,
    get_maintenance_links,
    status_key,
)
from martwright.plans.materials.prices import (
    VALUATION_COLUMNS,
    get_list_prices,
    get_plant_valuations,
    get_status_dates,
)
from martwright.plans.rules import DEFAULT_RULES, EQUIPMENT_BOM, MartRules
from martwright.plans.texts import get_material_texts
from martwright.session import run_concurrently
from martwright.sources.landing import Landing
from martwright.sources.scratch import materialize_measured

# Aliases of the BOM and material numbers that reports use as join keys.
_JOIN_KEY_ALIASES = {
    "bill_of_material": "stlnr",
    "amount_key": "idnrk",
    "price_key": "idnrk",
    "date_key": "idnrk",
}

# Material details nearly double the row width, so up to this fan-out it is cheaper to join them last.
_LOW_FANOUT_THRESHOLD = 1.5

ITEM_COLUMNS = (
    *(
        "equnr",
        "stlnr",
        "bill_of_material",
        "datuv",
        "menge",
        "potx1",
        "posnr",
        "stlty",
        "stlkn",
    ),
    *(
        "amount_key",
        "price_key",
        "date_key",
        "idnrk",
        "material_text",
        "erskz",
        "clszu",
        "stpoz",
    ),
    *("class_key", "status_key", "stlal", "lkenz"),
    *("datab", "knumh", "kschl", "vkorg", "kbetr", "kunnr"),
    *("cuobj", "klart", "objek", "attribute", "recommended_qty"),
    *VALUATION_COLUMNS,
    "mstdv",
)


def get_headers_in_scope(
    landing: Landing, structure: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the maintenance BOM headers for the equipment in ``structure``."""
    links = get_maintenance_links(landing.table("bom_links"), rules)
    return join_dimension(
        links, structure.select("equnr").distinct(), "equnr", "left_semi"
    )


def filter_landing_to_boms(
    landing: Landing, headers: DataFrame
) -> tuple[Landing, DataFrame]:
    """Return the landing layer filtered to the given BOMs (at scan time if possible) and the materialized headers."""
    headers, header_count = materialize_measured(headers, F.count("*"))

    def read_filtered_table(table_name: str) -> DataFrame:
        df = landing.table(table_name)
        if table_name not in BOM_TABLES:
            return df
        if header_count > PREFILTER_KEYS:
            return join_dimension(
                df, headers.select("stlnr").distinct(), "stlnr", "left_semi"
            )
        return prefilter_by_keys(df, headers, "stlnr", header_count)

    return Landing(landing.spark, read_filtered_table), headers


def get_material_dimensions(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> list[DataFrame]:
    """Return material texts, list prices, plant valuations and status dates, each keyed by ``idnrk``."""
    matnr_dfs = (
        get_list_prices(landing, rules),
        get_plant_valuations(landing, rules),
        get_status_dates(landing),
    )
    return [
        get_material_texts(landing, rules),
        *(df.withColumnRenamed("matnr", "idnrk") for df in matnr_dfs),
    ]


def bom_items(
    landing: Landing, structure: DataFrame, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Build the BOM items for the equipment in ``structure``.

    Rows are kept narrow to minimize shuffle size. Material details add columns and fan out per price and plant, so
    they are joined last. The exception is when BOMs are widely shared: lines are then enriched first and fanned out
    to the equipment that uses each BOM afterwards. Derived columns are computed after the joins.
    """
    (filtered_landing, headers), with_materials, classification = run_concurrently(
        landing.spark,
        lambda: filter_landing_to_boms(
            landing, get_headers_in_scope(landing, structure, rules)
        ),
        lambda: build_combined_lookup(get_material_dimensions(landing, rules), "idnrk"),
        lambda: build_line_classification(landing, rules).withColumnRenamed(
            "objek", "class_key"
        ),
    )
    lines = get_active_lines(
        filtered_landing.table("bom_lines"), filtered_landing.table("bom_status")
    )
    derived_columns = {
        "stlty": F.lit(EQUIPMENT_BOM),
        "class_key": class_key(),
        "status_key": status_key(),
        # Check the class type: every classified object has one, whereas its object number may be missing.
        "objek": F.when(F.col("klart").isNotNull(), class_key()),
    }
    classified_lines = join_dimension(lines, classification, "class_key").drop(
        *derived_columns
    )
    if (
        compute_mean_fan_out(
            landing.table("bom_lines").filter(is_stock_item()), headers, ["stlnr"]
        )
        <= _LOW_FANOUT_THRESHOLD
    ):
        items = with_materials(fan_out_join(classified_lines, headers, ["stlnr"]))
    else:
        items = fan_out_join(with_materials(classified_lines), headers, ["stlnr"])
    select_exprs = (
        f"{_JOIN_KEY_ALIASES.get(name, name)} AS {name}" for name in ITEM_COLUMNS
    )
    return items.withColumns(derived_columns).selectExpr(*select_exprs)
