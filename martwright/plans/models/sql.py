"""DuckDB queries over the landing tables that produce the rows and labels for model evaluation."""

from martwright.plans.boms.sql import ACTIVE_LINES_SQL, LINE_CLASSIFICATION_SQL
from martwright.plans.sql import MATERIAL_PRICES_SQL, is_blank_sql

PRICE_LABELS_SQL = f"""
SELECT DISTINCT matnr, list_price
FROM material_records LEFT JOIN ({MATERIAL_PRICES_SQL}) ON idnrk = matnr AND list_price > 0
WHERE tabname = 'MBEW' AND stprs > 0
"""

MOST_COMMON_ATTRIBUTES_SQL = f"""
SELECT idnrk, attribute AS usual_attribute
FROM ({ACTIVE_LINES_SQL}) LEFT JOIN ({LINE_CLASSIFICATION_SQL}) ON objek = class_key
WHERE idnrk <> '' GROUP BY idnrk, attribute
QUALIFY 1 = row_number() OVER (
    PARTITION BY idnrk ORDER BY attribute IS NULL, count(DISTINCT (stlnr, stlkn)) DESC, attribute
)
"""

NEW_ITEM_FLAGS_SQL = f"""
SELECT stlnr, stlkn, idnrk, bool_or(NOT {is_blank_sql("erskz")}) AS is_spare FROM bom_lines
WHERE stlty = 'E' AND postp = 'L' AND stlkn IS NOT NULL AND idnrk <> ''
GROUP BY stlnr, stlkn, idnrk HAVING min(loaded_at) >= TIMESTAMP '2023-01-01'
"""

BOM_MATERIALS_SQL = """
SELECT stlnr, idnrk, min(loaded_at) < TIMESTAMP '2023-01-01' AS known FROM bom_lines
WHERE stlty = 'E' AND postp = 'L' AND idnrk <> '' GROUP BY stlnr, idnrk
"""
