"""DuckDB SQL fragments shared by the job packages' ``sql`` modules."""


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a code as an integer, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DECIMAL(38, 0)) END"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a yyyyMMdd string as a date, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '00010101' "
        f"THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"
    )


def is_blank_sql(expr: str) -> str:
    """Build SQL that checks whether a string is empty or only spaces. Null input yields null."""
    return f"(trim({expr}, ' ') = '')"


def snap_to_zero_sql(expr: str, tolerance: str = "1e-7") -> str:
    """Build SQL that replaces a double with zero if its absolute value is below ``tolerance``."""
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


MATERIAL_PRICES_SQL = """
SELECT c.matnr AS idnrk, max(a.kbetr) AS list_price
FROM price_records c JOIN price_records a ON a.tabname = 'KONP' AND a.knumh = c.knumh AND a.kunnr = ''
WHERE c.tabname = 'A909' AND c.datbi = '99991231' AND c.vkorg = '1100' AND c.kschl = 'PR00'
GROUP BY c.matnr
"""
