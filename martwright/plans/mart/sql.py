"""DuckDB reference queries over the landing tables, defining the expected results of the spare-parts mart jobs."""

from martwright.plans.boms import sql as boms
from martwright.plans.equipment.sql import (
    ANCESTOR_CLOSURE_SQL,
    INHERITED_ADDRESS_SQL,
    MASTER_SQL,
    STRUCTURE_SQL,
)
from martwright.plans.materials.sql import LIST_PRICES_SQL
from martwright.plans.sql import MATERIAL_PRICES_SQL, parse_integer_sql

HEADERS_IN_SCOPE_SQL = f"SELECT * FROM ({boms.MAINTENANCE_LINKS_SQL}) SEMI JOIN ({STRUCTURE_SQL}) USING (equnr)"

BOM_ITEMS_SQL = f"""
SELECT i.*, v.laepr, v.bwkey, v.lplpr, v.stprs, v.verpr, v.vprsv, v.zplp1, m.mstdv
FROM (
    SELECT DISTINCT h.equnr, h.stlnr, h.stlnr AS bill_of_material, datuv, menge, potx1, posnr, stlty, stlkn,
           idnrk AS amount_key, idnrk AS price_key, idnrk AS date_key, idnrk, material_text, erskz, clszu, stpoz,
           class_key, status_key, stlal, lkenz, datab, knumh, kschl, vkorg, kbetr, kunnr,
           cuobj, klart, objek, attribute, recommended_qty
    FROM ({HEADERS_IN_SCOPE_SQL}) h
    JOIN ({boms.ACTIVE_LINES_SQL}) l ON l.stlnr = h.stlnr
    LEFT JOIN ({LIST_PRICES_SQL}) p ON p.matnr = l.idnrk
    LEFT JOIN ({boms.LINE_CLASSIFICATION_SQL}) c ON c.objek = l.class_key
) i
LEFT JOIN material_records v
       ON v.tabname = 'MBEW' AND v.matnr = i.idnrk AND v.bwtar = '' AND v.bwkey IN ('1100', '2800')
LEFT JOIN material_records m ON m.tabname = 'MARA' AND m.matnr = i.idnrk
"""

STAR_SQL = f"""
WITH items AS MATERIALIZED ({BOM_ITEMS_SQL}),
facts AS MATERIALIZED (
    FROM (
        SELECT 1 AS load, equnr, stlnr, stlkn, idnrk, menge
        FROM ({HEADERS_IN_SCOPE_SQL}) JOIN ({boms.active_before_sql("2023-01-01")}) USING (stlnr)
        UNION ALL SELECT 2, equnr, stlnr, stlkn, idnrk, menge FROM items
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load, equnr, stlnr, stlkn ORDER BY idnrk DESC NULLS LAST, menge DESC NULLS LAST
    )
), equipment_keys AS (
    SELECT equnr, row_number() OVER (ORDER BY min(load), equnr) AS equipment_key FROM facts GROUP BY equnr
), materials AS (
    SELECT idnrk, row_number() OVER (ORDER BY first_load, idnrk) AS material_key, material_text, list_price
    FROM (SELECT idnrk, min(load) AS first_load FROM facts WHERE idnrk <> '' GROUP BY idnrk)
    LEFT JOIN (SELECT idnrk, max(material_text) AS material_text, max(kbetr) AS list_price FROM items GROUP BY idnrk)
    USING (idnrk)
)
SELECT equipment_key, equnr, label, stlnr, stlkn, coalesce(material_key, 0) AS material_key, m.idnrk, material_text,
       list_price, menge
FROM facts f JOIN equipment_keys USING (equnr)
JOIN (SELECT equnr, max(label) AS label FROM ({MASTER_SQL}) GROUP BY equnr) USING (equnr)
LEFT JOIN materials m ON m.idnrk = f.idnrk
WHERE load = 2
"""

MART_INVENTORY_SQL = f"""
SELECT 'class_codes' AS object_name, 'analytics' AS layer, 2::BIGINT AS row_count, 2::BIGINT AS distinct_keys
UNION ALL SELECT 'v_class_codes', 'access', 2, 2
UNION ALL SELECT 'v_equipment', 'access', count(*), count(DISTINCT equnr) FROM ({MASTER_SQL})
UNION ALL SELECT 'v_structure', 'access', count(*), count(DISTINCT equnr) FROM ({STRUCTURE_SQL})
UNION ALL SELECT 'v_bom_items', 'access', count(*), count(DISTINCT equnr) FROM ({BOM_ITEMS_SQL})
"""

JOIN_FANOUT_SQL = f"""
SELECT equnr, stlnr, count(*) AS mart_rows, count(DISTINCT stlkn) AS line_count, max(nth) AS most_rows_per_line,
       sum(menge)::DECIMAL(23, 3) AS summed_qty, (sum(menge) FILTER (nth = 1))::DECIMAL(23, 3) AS true_qty
FROM (
    SELECT *, row_number() OVER (PARTITION BY equnr, stlnr, stlkn ORDER BY menge DESC NULLS LAST) AS nth
    FROM ({BOM_ITEMS_SQL})
)
GROUP BY equnr, stlnr
"""

LINE_EXCLUSIONS_SQL = f"""
WITH lines AS (
    SELECT stlnr, stlkn, count(*) AS version_rows FROM bom_lines WHERE stlty = 'E' AND stlkn IS NOT NULL GROUP BY ALL
), stocked AS (SELECT DISTINCT stlnr, stlkn, true AS found FROM ({boms.LATEST_LINES_SQL})),
tracked AS (
    SELECT DISTINCT stlnr, stlkn, true AS found FROM bom_status
    WHERE stlty = 'E' AND stlal IS NOT NULL AND {parse_integer_sql("stasz")} IS NOT NULL
), live AS (SELECT DISTINCT stlnr, stlkn, true AS found FROM ({boms.ACTIVE_STATUS_SQL}))
SELECT stlnr, stlkn,
       CASE WHEN stocked.found IS NULL THEN 'no_stock_version' WHEN tracked.found IS NULL THEN 'no_status'
            WHEN live.found IS NULL THEN 'not_live'
            WHEN stlnr NOT IN (SELECT stlnr FROM ({HEADERS_IN_SCOPE_SQL})) THEN 'out_of_scope' END AS reason,
       version_rows
FROM lines
LEFT JOIN stocked USING (stlnr, stlkn) LEFT JOIN tracked USING (stlnr, stlkn) LEFT JOIN live USING (stlnr, stlkn)
WHERE reason IS NOT NULL
"""

RECOMMENDED_SPARES_SQL = f"""
SELECT root_family, attribute, idnrk, count(*) AS recommendations, count(DISTINCT equnr) AS equipment_count,
       sum(quantity) AS total_recommended
FROM (
    SELECT equnr, stlnr, stlkn, idnrk, attribute, max(recommended_qty) AS quantity
    FROM ({BOM_ITEMS_SQL}) WHERE attribute IS NOT NULL AND idnrk <> '' GROUP BY ALL
) JOIN (SELECT DISTINCT equnr, root_family FROM ({STRUCTURE_SQL})) USING (equnr)
GROUP BY root_family, attribute, idnrk
"""

SITE_DEMAND_SQL = f"""
SELECT adrnr, idnrk, sum(quantity) AS recommended_qty, sum(quantity * list_price) AS list_value
FROM (
    SELECT stlnr, stlkn, idnrk, attribute, max(recommended_qty) AS quantity
    FROM ({boms.ACTIVE_LINES_SQL}) JOIN ({boms.LINE_CLASSIFICATION_SQL}) ON objek = class_key
    WHERE attribute IS NOT NULL AND idnrk <> '' GROUP BY ALL
)
JOIN ({boms.MAINTENANCE_LINKS_SQL}) USING (stlnr)
JOIN ({INHERITED_ADDRESS_SQL}) USING (equnr)
LEFT JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk)
GROUP BY adrnr, idnrk
"""

SUBTREE_ROLLUP_SQL = f"""
WITH own AS (
    SELECT equnr, coalesce(sum(line_count), 0)::BIGINT AS lines, coalesce(sum(list_value), 0) AS value
    FROM (SELECT DISTINCT equnr FROM ({MASTER_SQL}))
    LEFT JOIN ({boms.MAINTENANCE_LINKS_SQL}) USING (equnr)
    LEFT JOIN (FROM ({boms.LIST_VALUE_SQL}) QUALIFY stlal = min(stlal) OVER (PARTITION BY stlnr)) USING (stlnr)
    GROUP BY equnr
)
SELECT a.equnr, a.lines AS own_lines, a.value AS own_value, count(*) AS subtree_size, max(distance) AS height,
       sum(d.lines)::BIGINT AS subtree_lines, sum(d.value) AS subtree_value
FROM ({ANCESTOR_CLOSURE_SQL}) JOIN own a ON a.equnr = ancestor JOIN own d ON d.equnr = descendant
GROUP BY a.equnr, a.lines, a.value
"""
