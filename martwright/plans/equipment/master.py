"""The equipment master: current equipment with description, parent, address and model.

It is written in Spark SQL so that the jobs and a catalog view over the landing tables can share one query.
Each source is deduplicated before it is joined, so duplicate landing rows never cause join fan-out and the
wide result needs no further deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension, make_splittable_subquery
from martwright.plans.rules import (
    DEFAULT_RULES,
    FIRST_SEGMENT,
    OPEN_END_DATE,
    MartRules,
)
from martwright.plans.texts import get_equipment_texts, build_equipment_texts_query
from martwright.sources.landing import (
    Landing,
    format_sql_literals,
    qualify_landing_tables,
)
from martwright.sources.tables import create_namespace, publish_view

EQUIPMENT_VIEW = "v_equipment"
ADDRESS_COLUMNS = (
    "city1",
    "name1",
    "name2",
    "post_code1",
    "sort1",
    "street",
    "str_suppl1",
    "title",
)

_ADDRESS_COLUMNS_SQL = ", ".join(ADDRESS_COLUMNS)


def get_current_versions(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the open-ended usage periods in the mart's plants. Roots have a null ``parent``."""
    return landing.sql(_current_versions_sql(rules))


def get_allowed_equipment(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Filter equipment to the types that the mart covers."""
    return landing.sql(_allowed_equipment_sql(rules))


def get_equipment_with_descriptions(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return the model and assembly material of all allowed equipment, with description and label where available."""
    return landing.sql(_equipment_with_descriptions_sql(rules))


def get_location_addresses(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each location with its address and country name, where available."""
    return landing.sql(_location_addresses_sql(rules))


def build_equipment_master(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Build the master with one row per current equipment, or one per combination of conflicting source rows."""
    return landing.sql(_equipment_master_sql(rules))


def publish_equipment_view(
    spark: SparkSession,
    landing_namespace: str,
    access_namespace: str,
    rules: MartRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the master as the catalog view ``v_equipment``. It is not materialized, so it is never stale."""
    create_namespace(spark, access_namespace)
    query = qualify_landing_tables(_equipment_master_sql(rules), landing_namespace)
    return publish_view(spark, query, f"{access_namespace}.{EQUIPMENT_VIEW}")


def model_family(model: Column, rules: MartRules = DEFAULT_RULES) -> Column:
    """Map a free-text model to its family, e.g. 'SGT- 800 B' to 'SGT-800'. An empty model stays empty."""
    normalized_model = F.replace(model, F.lit(" "), F.lit(""))
    return (
        F.when(
            model.startswith(rules.family_prefix),
            normalized_model.substr(1, rules.family_length),
        )
        .when(model == "", "")
        .otherwise(rules.other_family)
    )


def get_model_families(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return the label, model and model family of all allowed equipment, whether current or not."""
    models = get_allowed_equipment(landing, rules).select("equnr", "typbz").distinct()
    return join_dimension(models, get_equipment_texts(landing, rules), "equnr").select(
        "equnr", "label", "typbz", model_family(F.col("typbz"), rules).alias("family")
    )


def _current_versions_sql(rules: MartRules) -> str:
    return f"""
        SELECT DISTINCT equnr, iloan, tidnr, CASE WHEN trim(hequi) <> '' THEN hequi END AS parent, iwerk
        FROM {{equipment_versions}}
        WHERE datbi = '{OPEN_END_DATE}' AND eqlfn = '{FIRST_SEGMENT}' AND iwerk IN ({format_sql_literals(*rules.plants)})
    """


def _allowed_equipment_sql(rules: MartRules) -> str:
    return f"SELECT equnr, typbz, matnr, eqtyp FROM {{equipment}} WHERE eqtyp IN ({format_sql_literals(*rules.equipment_types)})"


def _equipment_with_descriptions_sql(rules: MartRules) -> str:
    return f"""
        SELECT * FROM (SELECT DISTINCT equnr, typbz, matnr FROM ({_allowed_equipment_sql(rules)}))
        LEFT JOIN {make_splittable_subquery(build_equipment_texts_query(rules))} USING (equnr)
    """


def _location_addresses_sql(rules: MartRules) -> str:
    country_names_sql = f"""
        SELECT DISTINCT land1 AS country, landx, spras FROM {{country_texts}} WHERE spras = {format_sql_literals(rules.language)}
    """
    addresses_sql = f"""
        SELECT *
        FROM (SELECT DISTINCT addrnumber AS adrnr, country, {_ADDRESS_COLUMNS_SQL} FROM {{site_records}} WHERE tabname = 'ADRC')
        LEFT JOIN {make_splittable_subquery(country_names_sql)} USING (country)
    """
    return f"""
        SELECT iloan, aufnr, adrnr, country, {_ADDRESS_COLUMNS_SQL}, landx, spras
        FROM (SELECT DISTINCT iloan, aufnr, adrnr FROM {{site_records}} WHERE tabname = 'ILOA')
        LEFT JOIN {make_splittable_subquery(addresses_sql)} USING (adrnr)
    """


def _equipment_master_sql(rules: MartRules) -> str:
    # Join addresses last so that Spark can eliminate the join for queries that need only the hierarchy.
    return f"""
        SELECT equnr AS equipment_no, equnr, iloan, tidnr, parent, label, description, iwerk,
               aufnr, adrnr, country, country AS country_key, {_ADDRESS_COLUMNS_SQL}, landx, spras, typbz, matnr
        FROM ({_current_versions_sql(rules)})
        JOIN {make_splittable_subquery(_equipment_with_descriptions_sql(rules))} USING (equnr)
        LEFT JOIN {make_splittable_subquery(_location_addresses_sql(rules))} USING (iloan)
    """
