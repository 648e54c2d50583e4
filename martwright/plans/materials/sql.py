"""DuckDB reference queries over the landing tables, defining the expected results of the material jobs."""

from martwright.plans.boms.sql import ACTIVE_LINES_SQL, MAINTENANCE_LINKS_SQL
from martwright.plans.sql import MATERIAL_PRICES_SQL, parse_date_sql

LIST_PRICES_SQL = """
SELECT DISTINCT c.matnr, c.knumh, c.datab, c.kschl, c.vkorg, a.kbetr, a.kunnr
FROM price_records c LEFT JOIN price_records a ON a.tabname = 'KONP' AND a.knumh = c.knumh AND a.kunnr = ''
WHERE c.tabname = 'A909' AND c.datbi = '99991231' AND c.vkorg = '1100' AND c.kschl = 'PR00'
"""

PRICE_CHANGES_SQL = f"""
WITH prices AS (
    SELECT c.matnr, {parse_date_sql("c.datab")} AS first_day, max(a.kbetr) AS price
    FROM price_records c JOIN price_records a ON a.tabname = 'KONP' AND a.knumh = c.knumh AND a.kunnr = ''
    WHERE c.tabname = 'A909' AND c.vkorg = '1100' AND c.kschl = 'PR00'
      AND {parse_date_sql("c.datab")} <= {parse_date_sql("c.datbi")}
    GROUP BY ALL
)
SELECT n.matnr, n.first_day, o.price AS old_price, n.price AS new_price,
       n.price >= 10 * o.price OR o.price >= 10 * n.price AS suspect
FROM prices n ASOF JOIN prices o ON o.matnr = n.matnr AND o.first_day < n.first_day WHERE o.price <> n.price
"""

VALUATIONS_SQL = """
WITH valued AS (FROM material_records WHERE tabname = 'MBEW' AND bwtar = '' AND bwkey IN ('1100', '2800')),
masters AS (FROM material_records WHERE tabname = 'MARA')
SELECT matnr, v.laepr, v.bwkey, v.lplpr, v.stprs, v.verpr, v.vprsv, v.zplp1, m.mstdv
FROM (SELECT matnr FROM valued UNION SELECT matnr FROM masters)
LEFT JOIN valued v USING (matnr) LEFT JOIN masters m USING (matnr)
"""

MARGINS_SQL = f"""
SELECT matnr, bwkey, unit_cost, list_price, list_price - unit_cost AS margin,
       list_price::DOUBLE / unit_cost::DOUBLE AS markup,
       CASE WHEN list_price IS NULL THEN 'no_price' WHEN unit_cost IS NULL THEN 'no_cost'
            WHEN margin < 0 THEN 'below_cost' ELSE 'ok' END AS status
FROM (
    SELECT matnr, bwkey, max(cost) FILTER (cost > 0) AS unit_cost
    FROM (SELECT *, CASE vprsv WHEN 'S' THEN stprs WHEN 'V' THEN verpr END AS cost FROM material_records)
    WHERE tabname = 'MBEW' AND bwtar = '' AND bwkey IN ('1100', '2800') GROUP BY matnr, bwkey
) LEFT JOIN ({MATERIAL_PRICES_SQL}) ON idnrk = matnr
"""

VALIDITY_CONFLICTS_SQL = f"""
WITH periods AS (
    SELECT DISTINCT matnr, vkorg, kschl, knumh, datab, datbi, {parse_date_sql("datab")} AS a, {parse_date_sql("datbi")} AS b
    FROM price_records WHERE tabname = 'A909' AND matnr || vkorg || kschl IS NOT NULL
), followed AS (
    SELECT p.*, max(q.b) AS e
    FROM periods p
    LEFT JOIN periods q ON q.matnr = p.matnr AND q.vkorg = p.vkorg AND q.kschl = p.kschl AND q.a <= q.b
                       AND q.datab || q.datbi || q.knumh < p.datab || p.datbi || p.knumh
    GROUP BY ALL
)
SELECT matnr, vkorg, kschl, knumh, datab, datbi,
       CASE WHEN (a <= b) IS NOT TRUE THEN 'invalid' WHEN a <= e THEN 'overlap' WHEN a - e > 1 THEN 'gap' END AS issue,
       CAST(CASE issue WHEN 'overlap' THEN least(e, b) - a + 1 WHEN 'gap' THEN a - e - 1 END AS INTEGER) AS days
FROM followed WHERE issue IS NOT NULL
"""

WHERE_USED_SQL = f"""
SELECT idnrk, count(DISTINCT (stlnr, stlkn)) AS line_count, count(DISTINCT stlnr) AS bom_count,
       count(DISTINCT equnr) AS equipment_count,
       coalesce(sum(quantity) FILTER (equnr IS NOT NULL), 0)::DECIMAL(38, 3) AS installed_qty
FROM (SELECT idnrk, stlnr, stlkn, max(menge) AS quantity FROM ({ACTIVE_LINES_SQL}) WHERE idnrk <> '' GROUP BY ALL)
LEFT JOIN ({MAINTENANCE_LINKS_SQL}) USING (stlnr)
GROUP BY idnrk
"""

ABC_CLASSES_SQL = f"""
SELECT *, CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS value_class
FROM (
    SELECT idnrk, installed_qty * list_price AS installed_value, row_number() OVER dearest_first AS value_rank,
           (sum(installed_value) OVER dearest_first - installed_value) / sum(installed_value) OVER () AS share_before
    FROM ({WHERE_USED_SQL}) JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk) WHERE installed_value > 0
    WINDOW dearest_first AS (ORDER BY installed_value DESC, idnrk)
)
"""

FREQUENT_MATERIALS_SQL = """
SELECT idnrk, count(*) AS approx_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM bom_lines WHERE idnrk <> '' GROUP BY idnrk QUALIFY approx_rows * 1000 >= total_rows
"""

EXACT_REACH_SQL = """
SELECT idnrk, coalesce(load_year, 'all') AS period, count(*) AS row_count, count(DISTINCT stlnr) AS boms
FROM (SELECT *, strftime(loaded_at, '%Y') AS load_year FROM bom_lines WHERE stlty = 'E' AND idnrk <> '')
GROUP BY GROUPING SETS ((idnrk, load_year), (idnrk))
"""
