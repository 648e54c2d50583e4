"""DuckDB SQL reference implementations of the landing table audits."""

from martwright.plans.audits.landing import FOREIGN_KEYS, SOURCE_KEYS
from martwright.plans.sql import is_blank_sql
from martwright.sources.schemas import DEDICATED_TABLE_BY_SOURCE, SHARED_TABLE_BY_SOURCE


def _source_sql(name: str) -> str:
    return (
        DEDICATED_TABLE_BY_SOURCE.get(name)
        or f"(SELECT * FROM {SHARED_TABLE_BY_SOURCE[name]} WHERE tabname = '{name}')"
    )


KEY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS source, (SELECT count(*) FROM {_source_sql(name)}) AS row_count,
           (SELECT count(*) FROM {_source_sql(name)} WHERE {" || ".join(keys)} IS NULL) AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT sum(copies) AS copies, count(*) AS variants
        FROM (SELECT COLUMNS(lambda c: c <> 'loaded_at'), count(*) AS copies FROM {_source_sql(name)} GROUP BY ALL)
        WHERE {" || ".join(keys)} IS NOT NULL GROUP BY {", ".join(keys)}
    )
    """ for name, keys in SOURCE_KEYS.items())

DANGLING_IDS_SQL = " UNION ALL ".join(f"""
    SELECT '{fk.name}' AS reference, r.{fk.column} AS missing_id, count(*) AS row_count
    FROM {_source_sql(fk.source)} r ANTI JOIN {_source_sql(fk.master)} m ON m.{fk.master_column} = r.{fk.column}
    WHERE NOT {is_blank_sql("r." + fk.column)} GROUP BY missing_id
    """ for fk in FOREIGN_KEYS)

TEXT_GAPS_SQL = f"""
SELECT o.kind, o.objkey, CASE WHEN count(*) FILTER (spras = 'E') = 0 THEN 'missing' ELSE 'ambiguous' END AS issue,
       count(DISTINCT txt) FILTER (spras = 'E') AS english_texts,
       coalesce(string_agg(DISTINCT spras, ',' ORDER BY spras) FILTER (spras <> 'E'), '') AS other_languages
FROM (
    SELECT 'equipment' AS kind, 'EQKT' AS tabname, equnr AS objkey FROM equipment
    UNION SELECT 'material', 'MAKT', matnr FROM material_records WHERE tabname = 'MARA'
) o
LEFT JOIN object_texts t ON t.tabname = o.tabname AND t.objkey = o.objkey AND NOT {is_blank_sql("t.txt")}
GROUP BY o.kind, o.objkey HAVING english_texts <> 1
"""
