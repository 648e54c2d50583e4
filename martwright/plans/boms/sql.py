"""DuckDB reference queries for the BOM jobs, run against the landing tables."""

from martwright.plans.boms.classification import SPARE_ATTRIBUTES
from martwright.plans.sql import (
    MATERIAL_PRICES_SQL,
    is_blank_sql,
    parse_date_sql,
    parse_integer_sql,
)

MAINTENANCE_LINKS_SQL = f"SELECT DISTINCT equnr, stlnr FROM bom_links WHERE {parse_integer_sql('stlan')} = 4"


def _latest_lines_sql(lines_table: str) -> str:
    return f"""
    SELECT stlty, stlnr, stlkn, stpoz, idnrk, menge, datuv, erskz, clszu, potx1, posnr FROM {lines_table}
    WHERE stlty = 'E' AND postp = 'L' AND stlkn IS NOT NULL
    QUALIFY stpoz = max(stpoz) OVER (PARTITION BY stlnr, stlkn)
    """


def _active_status_sql(status_table: str) -> str:
    return f"""
    SELECT DISTINCT stlnr, stlal, stlkn, {parse_integer_sql("stasz")} AS counter, lkenz FROM {status_table}
    WHERE stlty = 'E' AND stlal IS NOT NULL AND stlkn IS NOT NULL
    QUALIFY counter = max(counter) OVER (PARTITION BY stlnr, stlal, stlkn) AND {is_blank_sql("lkenz")}
    """


LATEST_LINES_SQL = _latest_lines_sql("bom_lines")
ACTIVE_STATUS_SQL = _active_status_sql("bom_status")

ACTIVE_LINES_SQL = f"""
SELECT DISTINCT l.*, t.txt AS material_text, l.stlty || l.stlnr || l.clszu AS class_key,
       l.stlkn || l.stlnr || l.stlty AS status_key, s.stlal, s.lkenz
FROM ({LATEST_LINES_SQL}) l
JOIN ({ACTIVE_STATUS_SQL}) s ON s.stlnr = l.stlnr AND s.stlkn = l.stlkn
LEFT JOIN object_texts t ON t.tabname = 'MAKT' AND t.objkey = l.idnrk AND t.spras = 'E'
"""

_SNAPSHOT_SELECT_SQL = "SELECT DISTINCT stlnr, stlal, stlkn, stpoz, idnrk, menge"


def active_before_sql(cutoff_date: str) -> str:
    """Build the active lines query using only rows loaded before ``cutoff_date``."""
    lines, status = (
        f"(FROM {table} WHERE loaded_at < TIMESTAMP '{cutoff_date}')"
        for table in ("bom_lines", "bom_status")
    )
    return f"{_SNAPSHOT_SELECT_SQL} FROM ({_latest_lines_sql(lines)}) JOIN ({_active_status_sql(status)}) USING (stlnr, stlkn)"


ACTIVE_LINE_CHANGES_SQL = f"""
WITH old_state AS ({active_before_sql("2023-06-01")}),
new_state AS ({_SNAPSHOT_SELECT_SQL} FROM ({ACTIVE_LINES_SQL}))
SELECT *, 'kept' AS change FROM (FROM old_state INTERSECT FROM new_state)
UNION ALL SELECT *, 'removed' FROM (FROM old_state EXCEPT FROM new_state)
UNION ALL SELECT *, 'added' FROM (FROM new_state EXCEPT FROM old_state)
"""

VERSION_HISTORY_SQL = f"""
SELECT stlnr, stlkn, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       CAST(count(*) OVER (PARTITION BY stlnr, stlkn) AS INTEGER) AS versions, counter, idnrk, menge,
       lag(idnrk) OVER in_order AS previous_idnrk,
       version_no > 1 AND previous_idnrk IS DISTINCT FROM idnrk AS material_changed,
       menge - lag(menge) OVER in_order AS qty_change
FROM (SELECT DISTINCT stlnr, stlkn, {parse_integer_sql("stpoz")} AS counter, idnrk, menge FROM bom_lines WHERE stlty = 'E')
WHERE stlkn IS NOT NULL AND counter IS NOT NULL
WINDOW in_order AS (PARTITION BY stlnr, stlkn ORDER BY counter, idnrk NULLS LAST, menge NULLS LAST)
"""

SUPERSESSIONS_SQL = f"""
WITH RECURSIVE in_use AS (SELECT DISTINCT idnrk FROM ({ACTIVE_LINES_SQL}) WHERE idnrk IS NOT NULL),
versions AS (
    SELECT stlnr, stlkn, {parse_integer_sql("stpoz")} AS counter, list(DISTINCT idnrk) FILTER (idnrk <> '') AS held
    FROM (FROM bom_lines UNION ALL BY NAME FROM bom_line_archive) WHERE stlty = 'E' AND stlkn IS NOT NULL
    GROUP BY stlnr, stlkn, counter
), steps AS (
    SELECT unnest(held) AS idnrk, lead(held) OVER (PARTITION BY stlnr, stlkn ORDER BY counter) AS held_next
    FROM versions WHERE counter IS NOT NULL
), retired AS MATERIALIZED (
    SELECT idnrk, list_min(held_next) AS successor, count(*) AS times FROM steps
    WHERE NOT list_contains(held_next, idnrk) AND len(held_next) > 0 AND idnrk NOT IN (FROM in_use)
    GROUP BY idnrk, successor
    QUALIFY row_number() OVER (PARTITION BY idnrk ORDER BY times DESC, successor) = 1
), trails AS (
    SELECT idnrk, successor AS reached, [idnrk] AS passed FROM retired
    UNION ALL
    SELECT t.idnrk, r.successor, list_append(t.passed, r.idnrk) FROM trails t JOIN retired r ON r.idnrk = t.reached
    WHERE NOT list_contains(t.passed, r.idnrk)
)
SELECT r.*, t.reached AS current_material, CAST(len(t.passed) AS INTEGER) AS steps
FROM retired r LEFT JOIN (FROM trails WHERE reached IN (FROM in_use)) t ON t.idnrk = r.idnrk
"""

ALTERNATIVE_DIFFERENCES_SQL = f"""
SELECT stlnr, stlal, alternatives, count(*) AS line_count, count(*) FILTER (held_by = alternatives) AS common_lines,
       count(*) FILTER (held_by = 1) AS own_lines
FROM (
    SELECT *, count(DISTINCT stlal) OVER (PARTITION BY stlnr) AS alternatives,
           count(*) OVER (PARTITION BY stlnr, stlkn) AS held_by
    FROM (SELECT DISTINCT stlnr, stlal, stlkn FROM ({ACTIVE_LINES_SQL}))
)
WHERE alternatives > 1 GROUP BY stlnr, stlal, alternatives
"""

COUNTER_ORDER_CONFLICTS_SQL = f"""
WITH counters AS (
    SELECT stlnr, stlkn, {parse_integer_sql("stpoz")} AS counter, max(stpoz) OVER (PARTITION BY stlnr, stlkn) AS text_winner
    FROM bom_lines WHERE stlty = 'E' AND postp = 'L' AND stlkn IS NOT NULL
)
SELECT stlnr, stlkn, text_winner, max(counter) AS greatest_counter, count(DISTINCT counter) AS newer_versions
FROM counters WHERE counter IS NOT NULL AND coalesce(counter > {parse_integer_sql("text_winner")}, true)
GROUP BY stlnr, stlkn, text_winner
"""

_ATTRIBUTE_ROWS = ", ".join(
    f"({attribute.code}, '{attribute.text}')" for attribute in SPARE_ATTRIBUTES
)

LINE_CLASSIFICATION_SQL = f"""
SELECT DISTINCT o.objek, o.cuobj, o.klart, names.attribute, v.atflv AS recommended_qty
FROM class_records o
LEFT JOIN class_records v ON v.tabname = 'AUSP' AND v.objek = o.cuobj AND v.klart = o.klart AND v.atflv >= 1
LEFT JOIN (VALUES {_ATTRIBUTE_ROWS}) names(code, attribute) ON names.code = {parse_integer_sql("v.atinn")}
WHERE o.tabname = 'INOB' AND starts_with(o.objek, 'E') AND {parse_integer_sql("o.klart")} = 23
"""

_ATTRIBUTE_COLUMNS = ", ".join(
    f"max(recommended_qty) FILTER (attribute = '{attribute.text}') AS {attribute.column}"
    for attribute in SPARE_ATTRIBUTES
)

ATTRIBUTE_MATRIX_SQL = f"SELECT objek, {_ATTRIBUTE_COLUMNS} FROM ({LINE_CLASSIFICATION_SQL}) GROUP BY objek"

CLASS_KEY_COLLISIONS_SQL = f"""
SELECT objek AS class_key, count(DISTINCT (stlnr, stlkn)) AS line_count,
       count(DISTINCT nullif(idnrk, '')) AS material_count, count(DISTINCT cuobj) AS object_count
FROM ({LATEST_LINES_SQL}) JOIN ({LINE_CLASSIFICATION_SQL}) ON objek = stlty || stlnr || clszu
GROUP BY objek HAVING line_count > 1
"""

LIST_VALUE_SQL = f"""
WITH lines AS (
    SELECT stlnr, stlal, idnrk, menge, bool_or(NOT {is_blank_sql("erskz")}) OVER line AS is_spare
    FROM ({ACTIVE_LINES_SQL}) WINDOW line AS (PARTITION BY stlnr, stlal, stlkn)
    QUALIFY row_number() OVER (line ORDER BY idnrk DESC NULLS LAST, menge DESC NULLS LAST) = 1
), valued AS (
    SELECT *, menge::DECIMAL(24, 3) * list_price AS value FROM lines LEFT JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk)
)
SELECT stlnr, stlal, count(*) AS line_count, count(value) AS valued_lines,
       coalesce(sum(value), 0)::DECIMAL(35, 5) AS list_value,
       coalesce(sum(value) FILTER (is_spare), 0)::DECIMAL(35, 5) AS spare_value
FROM valued GROUP BY stlnr, stlal
"""

_DEDUPLICATE_LINES_SQL = """
QUALIFY row_number() OVER (PARTITION BY stlnr, stlal, stlkn ORDER BY idnrk DESC NULLS LAST, menge DESC NULLS LAST) = 1
"""

VALUE_BRIDGE_SQL = f"""
WITH old_prices AS (
    SELECT matnr AS idnrk,
           (SELECT max(kbetr) FROM price_records a WHERE tabname = 'KONP' AND a.knumh = c.knumh AND kunnr = '') AS price
    FROM price_records c
    WHERE tabname = 'A909' AND vkorg = '1100' AND kschl = 'PR00'
      AND DATE '2022-12-31' BETWEEN {parse_date_sql("datab")} AND {parse_date_sql("datbi")}
    QUALIFY row_number() OVER (PARTITION BY matnr ORDER BY datab DESC, knumh DESC) = 1
), old_lines AS (
    SELECT stlnr, stlal, stlkn, coalesce(menge::DECIMAL(24, 3) * price, 0) AS was,
           coalesce(menge::DECIMAL(24, 3) * list_price, 0) AS repriced
    FROM (FROM ({active_before_sql("2023-01-01")}) {_DEDUPLICATE_LINES_SQL})
    LEFT JOIN old_prices USING (idnrk) LEFT JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk)
), new_lines AS (
    SELECT stlnr, stlal, stlkn, coalesce(menge::DECIMAL(24, 3) * list_price, 0) AS today
    FROM (FROM ({ACTIVE_LINES_SQL}) {_DEDUPLICATE_LINES_SQL}) LEFT JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk)
), sums AS (
    SELECT stlnr, stlal, coalesce(sum(was), 0) AS old_value, coalesce(sum(repriced) - sum(was), 0) AS price_effect,
           coalesce(sum(today) FILTER (was IS NULL), 0) AS added_value,
           coalesce(sum(repriced) FILTER (today IS NULL), 0) AS removed_value, coalesce(sum(today), 0) AS new_value
    FROM old_lines FULL JOIN new_lines USING (stlnr, stlal, stlkn) GROUP BY stlnr, stlal
)
SELECT * EXCLUDE (new_value), new_value - old_value - price_effect - added_value + removed_value AS changed_value,
       new_value
FROM sums
"""

PRICE_AS_OF_SQL = f"""
WITH chosen AS (
    SELECT l.*, c.knumh
    FROM (SELECT DISTINCT stlnr, stlkn, idnrk, datuv FROM ({LATEST_LINES_SQL})) l
    LEFT JOIN (
        SELECT * FROM price_records WHERE tabname = 'A909' AND vkorg = '1100' AND kschl = 'PR00'
    ) c ON c.matnr = l.idnrk AND {parse_date_sql("l.datuv")} BETWEEN {parse_date_sql("c.datab")} AND {parse_date_sql("c.datbi")}
    QUALIFY 1 = row_number() OVER (PARTITION BY stlnr, stlkn, idnrk, datuv ORDER BY c.datab DESC, c.knumh DESC)
)
SELECT stlnr, stlkn, idnrk, datuv, knumh,
       (SELECT max(kbetr) FROM price_records a WHERE tabname = 'KONP' AND a.knumh = chosen.knumh AND kunnr = '')
           AS price_then,
       list_price AS price_now
FROM chosen LEFT JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk)
"""

LINE_VALUES_SQL = f"""
SELECT CASE {is_blank_sql("erskz")} WHEN true THEN 'no' WHEN false THEN 'yes' ELSE 'unknown' END AS spare,
       menge::DECIMAL(24, 3) * list_price AS value
FROM ({LATEST_LINES_SQL}) JOIN ({MATERIAL_PRICES_SQL}) USING (idnrk) WHERE value IS NOT NULL
"""

_CONTENTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY stlnr) AS size, count(*) OVER (PARTITION BY idnrk) AS support
FROM (SELECT DISTINCT stlnr, idnrk FROM ({ACTIVE_LINES_SQL}) WHERE idnrk <> '')
"""

IDENTICAL_BOMS_SQL = f"""
SELECT stlnr, min(stlnr) OVER same AS first_stlnr, count(*) OVER same AS group_size, len(content) AS material_count
FROM (SELECT stlnr, list(idnrk ORDER BY idnrk) AS content FROM ({_CONTENTS_SQL}) GROUP BY stlnr)
WINDOW same AS (PARTITION BY content) QUALIFY group_size > 1
"""

SIMILAR_BOMS_SQL = f"""
WITH contents AS MATERIALIZED (SELECT * FROM ({_CONTENTS_SQL}) WHERE size >= 5)
SELECT a.stlnr AS stlnr_a, b.stlnr AS stlnr_b, count(*) AS shared, a.size + b.size - count(*) AS combined,
       shared / combined AS similarity
FROM contents a JOIN contents b ON b.idnrk = a.idnrk AND a.stlnr < b.stlnr
GROUP BY a.stlnr, b.stlnr, a.size, b.size HAVING 10 * shared >= 7 * combined
"""

ASSOCIATION_RULES_SQL = f"""
WITH contents AS MATERIALIZED ({_CONTENTS_SQL})
SELECT a.idnrk AS material, b.idnrk AS companion, count(*) AS together, together / a.support AS confidence,
       confidence / (b.support / (SELECT count(DISTINCT stlnr) FROM contents)) AS lift
FROM contents a JOIN contents b ON b.stlnr = a.stlnr AND b.idnrk <> a.idnrk
GROUP BY a.idnrk, b.idnrk, a.support, b.support HAVING together >= 5 AND 2 * together >= a.support
"""

VALIDATED_LOAD_SQL = f"""
SELECT CASE WHEN ({is_blank_sql("stlnr")} OR {is_blank_sql("stlty")} OR {is_blank_sql("stlkn")}) IS NOT FALSE THEN 'missing_key'
            WHEN {parse_integer_sql("stpoz")} IS NULL THEN 'bad_counter'
            WHEN {parse_date_sql("datuv")} IS NULL THEN 'bad_date'
            WHEN menge > 0 THEN 'accepted' ELSE 'bad_quantity' END AS outcome,
       strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS row_count, sum(menge)::DECIMAL(23, 3) AS total_qty
FROM bom_lines GROUP BY outcome, load_month
"""
