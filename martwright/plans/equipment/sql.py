"""DuckDB reference queries for the equipment jobs, run against the landing tables."""

from martwright.plans.sql import is_blank_sql, parse_date_sql

# The equipment types that the mart covers.
_ALLOWED_TYPES = "('M', 'C', 'S', 'G', 'K', 'E', 'I', 'Q', 'U', 'D', '')"
_PARENT_EXPR = f"CASE WHEN NOT {is_blank_sql('hequi')} THEN hequi END"


def _level_columns_sql(array_column: str, skipped: int = 0) -> str:
    return ", ".join(
        f"{array_column}[{level + skipped}] AS level{level}" for level in range(1, 17)
    )


CURRENT_VERSIONS_SQL = f"""
SELECT DISTINCT equnr, iloan, tidnr, {_PARENT_EXPR} AS parent, iwerk FROM equipment_versions
WHERE datbi = '99991231' AND eqlfn = '001' AND iwerk IN ('1100', '2800')
"""

DESCRIPTIONS_SQL = f"""
SELECT DISTINCT equnr, typbz, matnr, txt AS description, equnr || ' ' || txt AS label
FROM equipment LEFT JOIN object_texts ON tabname = 'EQKT' AND objkey = equnr AND spras = 'E'
WHERE eqtyp IN {_ALLOWED_TYPES}
"""

LOCATION_ADDRESSES_SQL = """
SELECT DISTINCT l.iloan, l.aufnr, l.adrnr, a.* EXCLUDE (tabname, iloan, aufnr, adrnr, addrnumber), c.landx, c.spras
FROM site_records l
LEFT JOIN site_records a ON a.tabname = 'ADRC' AND a.addrnumber = l.adrnr
LEFT JOIN country_texts c ON c.land1 = a.country AND c.spras = 'E'
WHERE l.tabname = 'ILOA'
"""

MASTER_SQL = f"""
SELECT DISTINCT v.equnr AS equipment_no, v.equnr, v.iloan, v.tidnr, {_PARENT_EXPR} AS parent,
       v.equnr || ' ' || t.txt AS label, t.txt AS description, v.iwerk, l.aufnr, l.adrnr,
       a.country, a.country AS country_key, a.city1, a.name1, a.name2, a.post_code1, a.sort1, a.street,
       a.str_suppl1, a.title, c.landx, c.spras, e.typbz, e.matnr
FROM equipment_versions v
JOIN equipment e ON e.equnr = v.equnr AND e.eqtyp IN {_ALLOWED_TYPES}
LEFT JOIN object_texts t ON t.tabname = 'EQKT' AND t.objkey = v.equnr AND t.spras = 'E'
LEFT JOIN site_records l ON l.tabname = 'ILOA' AND l.iloan = v.iloan
LEFT JOIN site_records a ON a.tabname = 'ADRC' AND a.addrnumber = l.adrnr
LEFT JOIN country_texts c ON c.land1 = a.country AND c.spras = 'E'
WHERE v.datbi = '99991231' AND v.eqlfn = '001' AND v.iwerk IN ('1100', '2800')
"""

MODEL_FAMILY_SQL = f"""
SELECT DISTINCT e.equnr, e.equnr || ' ' || t.txt AS label, e.typbz,
       CASE WHEN typbz = '' THEN '' WHEN starts_with(typbz, 'SGT') THEN replace(typbz, ' ', '')[:7]
            ELSE 'Other' END AS family
FROM equipment e LEFT JOIN object_texts t ON t.tabname = 'EQKT' AND t.objkey = e.equnr AND t.spras = 'E'
WHERE e.eqtyp IN {_ALLOWED_TYPES}
"""

_ROOT_CHAINS_SQL = f"""
WITH RECURSIVE nodes AS MATERIALIZED (SELECT DISTINCT equnr, parent, label FROM ({MASTER_SQL})),
chains AS (
    SELECT *, [equnr] AS visited, [coalesce(label, '')] AS labels FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.*, list_append(c.visited, n.equnr), list_append(c.labels, coalesce(n.label, ''))
    FROM chains c JOIN nodes n ON n.parent = c.equnr WHERE NOT list_contains(c.visited, n.equnr)
)
SELECT equnr, parent, label, visited[1] AS root, CAST(len(visited) AS INTEGER) AS depth, labels FROM chains
"""

HIERARCHY_PATHS_SQL = f"SELECT * EXCLUDE (labels), '/' || array_to_string(labels, '/') AS path FROM ({_ROOT_CHAINS_SQL})"

LEVEL_COLUMNS_SQL = f"""
SELECT equnr, root, depth, {_level_columns_sql("labels")},
       len(string_split(array_to_string(labels, '/'), '/')) > depth AS shifted
FROM ({_ROOT_CHAINS_SQL})
"""

_SPLIT_PATHS_SQL = f"""
SELECT DISTINCT equnr, parent, label, path, string_split(path, '/') AS pieces FROM ({HIERARCHY_PATHS_SQL})
"""

PATH_SEGMENTS_SQL = f"""
SELECT equnr, parent, label, path, piece_no, piece_no - 1 AS level_no, piece,
       max(piece) OVER (PARTITION BY label, parent) AS greatest_piece
FROM (
    SELECT *, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS piece_no, unnest(pieces) AS piece
    FROM ({_SPLIT_PATHS_SQL})
)
"""

_OUTCOME_EXPR = """
CASE WHEN NOT contains(level1, 'Spare Part Products') THEN 'not_spare_parts'
     WHEN regexp_matches(level1, 'wrong|error|fel') THEN 'barred_word'
     WHEN nodes_in_tree < 3 THEN 'too_small' ELSE 'kept' END
"""

TREE_SCREENING_SQL = f"""
SELECT *, {_OUTCOME_EXPR} AS outcome
FROM (
    SELECT pieces[2] AS level1, count(*) AS nodes_in_tree, count(DISTINCT equnr) AS equipment_count
    FROM ({_SPLIT_PATHS_SQL}) GROUP BY level1
)
"""

STRUCTURE_SQL = f"""
SELECT DISTINCT p.*, m.typbz AS root_model, m.family AS root_family
FROM (
    SELECT equnr, parent, label, equnr AS equip_limiter, path, {_level_columns_sql("pieces", skipped=1)},
           count(*) OVER (PARTITION BY pieces[2]) AS nodes_in_tree
    FROM ({_SPLIT_PATHS_SQL})
) p
LEFT JOIN ({MODEL_FAMILY_SQL}) m ON m.label = p.level1
WHERE {_OUTCOME_EXPR} = 'kept'
"""

INSTALLED_BASE_SQL = f"""
SELECT CASE grouping(landx, root_family) WHEN 0 THEN 'family' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
       landx, root_family, count(DISTINCT equnr) AS equipment_count, count(DISTINCT level1) AS tree_count
FROM ({STRUCTURE_SQL}) JOIN ({MASTER_SQL}) USING (equnr) GROUP BY ROLLUP (landx, root_family)
"""

ANCESTOR_CLOSURE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT equnr, parent FROM ({MASTER_SQL})),
climbs AS (
    SELECT DISTINCT equnr AS ancestor, [equnr] AS visited FROM links
    UNION ALL
    SELECT l.parent, list_append(c.visited, l.parent) FROM climbs c JOIN links l ON l.equnr = c.ancestor
    WHERE l.parent IN (SELECT equnr FROM links) AND NOT list_contains(c.visited, l.parent)
)
SELECT ancestor, visited[1] AS descendant, CAST(min(len(visited)) - 1 AS INTEGER) AS distance
FROM climbs GROUP BY ancestor, descendant
"""

UNREACHABLE_SQL = f"""
WITH master AS ({MASTER_SQL}),
gaps AS (
    SELECT c.descendant AS equnr, m.parent AS missing_parent, c.distance + 1 AS distance
    FROM ({ANCESTOR_CLOSURE_SQL}) c JOIN master m ON m.equnr = c.ancestor
    WHERE m.parent NOT IN (SELECT equnr FROM master)
    QUALIFY row_number() OVER (PARTITION BY c.descendant ORDER BY c.distance, m.parent) = 1
)
SELECT equnr,
       CASE WHEN missing_parent IS NULL THEN 'loop'
            WHEN missing_parent IN (SELECT equnr FROM equipment_versions) THEN 'filtered_parent'
            ELSE 'unknown_parent' END AS cause,
       missing_parent, distance
FROM (SELECT equnr FROM master EXCEPT SELECT equnr FROM ({HIERARCHY_PATHS_SQL})) LEFT JOIN gaps USING (equnr)
"""

INHERITED_ADDRESS_SQL = f"""
WITH master AS ({MASTER_SQL}),
nearest AS (
    SELECT c.descendant AS equnr, c.ancestor AS source_equnr, m.adrnr, c.distance, a.country
    FROM ({ANCESTOR_CLOSURE_SQL}) c
    JOIN master m ON m.equnr = c.ancestor AND NOT {is_blank_sql("m.adrnr")}
    JOIN site_records a ON a.tabname = 'ADRC' AND a.addrnumber = m.adrnr
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c.descendant ORDER BY c.distance, c.ancestor, m.adrnr, a.country DESC NULLS LAST
    )
)
SELECT * FROM (SELECT DISTINCT equnr FROM master) LEFT JOIN nearest USING (equnr)
"""

_VALIDITY_PERIODS_SQL = f"""
SELECT equnr, datbi, min({_PARENT_EXPR}) AS parent FROM equipment_versions
WHERE eqlfn = '001' AND {parse_date_sql("datbi")} IS NOT NULL GROUP BY equnr, datbi
"""

PARENT_CHANGES_SQL = f"""
WITH periods AS ({_VALIDITY_PERIODS_SQL})
SELECT a.equnr, {parse_date_sql("a.datbi")} AS last_day, a.parent AS from_parent, b.parent AS to_parent,
       CASE WHEN a.parent IS NULL THEN 'installed' WHEN b.parent IS NULL THEN 'removed' ELSE 'moved' END AS kind
FROM periods a JOIN periods b ON b.equnr = a.equnr AND b.datbi > a.datbi
QUALIFY row_number() OVER (PARTITION BY a.equnr, a.datbi ORDER BY b.datbi) = 1
        AND a.parent IS DISTINCT FROM b.parent
"""

HIERARCHY_AS_OF_SQL = f"""
WITH RECURSIVE held AS (
    SELECT equnr, parent, datbi AS valid_to FROM ({_VALIDITY_PERIODS_SQL}) WHERE datbi >= '20220630'
    QUALIFY datbi = min(datbi) OVER (PARTITION BY equnr)
), reached AS (
    SELECT equnr, equnr AS root, 1 AS depth FROM held WHERE parent IS NULL
    UNION ALL
    SELECT h.equnr, r.root, r.depth + 1 FROM reached r JOIN held h ON h.parent = r.equnr
)
SELECT * FROM held LEFT JOIN reached USING (equnr)
"""
