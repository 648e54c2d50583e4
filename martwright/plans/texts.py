"""Equipment and material descriptions. Missing descriptions never fall back to another language."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing, format_sql_literals


def get_equipment_texts(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct equipment ``description``, and a ``label`` that prefixes it with the equipment number."""
    return landing.sql(build_equipment_texts_query(rules))


def build_equipment_texts_query(rules: MartRules) -> str:
    """Build the ``Landing.sql`` query for :func:`get_equipment_texts`."""
    texts_query = _build_texts_query("EQKT", "equnr", "description", rules)
    return f"SELECT *, concat(equnr, ' ', description) AS label FROM ({texts_query})"


def get_material_texts(landing: Landing, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Return each material's distinct ``material_text`` values, keyed by ``idnrk`` to match the BOM lines."""
    return landing.sql(_build_texts_query("MAKT", "idnrk", "material_text", rules))


def _build_texts_query(
    source: str, key_alias: str, text_alias: str, rules: MartRules
) -> str:
    return f"""
        SELECT DISTINCT objkey AS {key_alias}, txt AS {text_alias} FROM {{object_texts}}
        WHERE tabname = '{source}' AND spras = {format_sql_literals(rules.language)}
    """
