"""Declared schemas of the landing tables.

ERP columns keep their source names; see ``docs/tables.md``. IDs are numeric strings with significant leading
zeros, business dates are yyyyMMdd strings, and no table has a reliable primary key.
"""

LANDING_SCHEMAS = {
    "hospital_years": (
        "country string, ropu string, lmic string, population bigint, incidence double, throughput double, "
        "report_year int, hospitals bigint, loaded_at timestamp_ntz"
    ),
    "equipment_versions": (
        "equnr string, hequi string, iloan string, tidnr string, iwerk string, datbi string, eqlfn string, "
        "loaded_at timestamp_ntz"
    ),
    "equipment": "equnr string, typbz string, matnr string, eqtyp string",
    "object_texts": "objkey string, tabname string, spras string, txt string",
    "site_records": (
        "tabname string, iloan string, aufnr string, adrnr string, addrnumber string, country string, "
        "city1 string, name1 string, name2 string, post_code1 string, sort1 string, street string, "
        "str_suppl1 string, title string"
    ),
    "country_texts": "land1 string, spras string, landx string, landx50 string",
    "bom_links": "equnr string, stlnr string, stlan string",
    "bom_lines": (
        "stlnr string, stlty string, stlkn string, stpoz string, idnrk string, menge decimal(13,3), "
        "datuv string, erskz string, clszu string, potx1 string, posnr string, postp string, "
        "loaded_at timestamp_ntz"
    ),
    "bom_line_archive": (
        "archive_id bigint, stlnr string, stlty string, stlkn string, stpoz string, idnrk string, "
        "menge decimal(13,3), postp string"
    ),
    "bom_status": (
        "stlnr string, stlty string, stlal string, stlkn string, stasz string, lkenz string, "
        "loaded_at timestamp_ntz"
    ),
    "price_records": (
        "knumh string, tabname string, matnr string, kschl string, vkorg string, datab string, datbi string, "
        "kunnr string, kbetr decimal(11,2)"
    ),
    "class_records": "objek string, tabname string, klart string, cuobj string, atinn string, atflv double",
    "material_records": (
        "matnr string, tabname string, mstdv string, bwkey string, bwtar string, laepr string, vprsv string, "
        "lplpr decimal(11,2), stprs decimal(11,2), verpr decimal(11,2), zplp1 decimal(11,2)"
    ),
}

# ERP sources that share a landing table in pairs, with ``tabname`` as the discriminator column.
SHARED_TABLE_BY_SOURCE = {
    "EQKT": "object_texts",
    "MAKT": "object_texts",
    "ILOA": "site_records",
    "ADRC": "site_records",
    "A909": "price_records",
    "KONP": "price_records",
    "INOB": "class_records",
    "AUSP": "class_records",
    "MARA": "material_records",
    "MBEW": "material_records",
}

# ERP sources with a dedicated landing table.
DEDICATED_TABLE_BY_SOURCE = {
    "EQUZ": "equipment_versions",
    "EQUI": "equipment",
    "T005T": "country_texts",
    "EQST": "bom_links",
    "STPO": "bom_lines",
    "STAS": "bom_status",
}
