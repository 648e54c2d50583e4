"""Key, referential integrity and description audits. Each uses map-side partial aggregation and avoids joins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import is_not_blank
from martwright.operators.joins import union_all
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.sources.landing import Landing

# The expected primary key columns of each ERP source.
SOURCE_KEYS = {
    "EQUZ": ("equnr", "datbi", "eqlfn"),
    "EQUI": ("equnr",),
    "T005T": ("land1", "spras"),
    "EQST": ("equnr", "stlnr", "stlan"),
    "STPO": ("stlty", "stlnr", "stlkn", "stpoz"),
    "STAS": ("stlty", "stlnr", "stlal", "stlkn", "stasz"),
    "EQKT": ("objkey", "spras"),
    "MAKT": ("objkey", "spras"),
    "ILOA": ("iloan",),
    "ADRC": ("addrnumber",),
    "A909": ("matnr", "kschl", "vkorg", "datbi"),
    "KONP": ("knumh", "kunnr"),
    "INOB": ("objek", "klart"),
    "AUSP": ("objek", "klart", "atinn"),
    "MARA": ("matnr",),
    "MBEW": ("matnr", "bwkey", "bwtar"),
}


class ForeignKey(NamedTuple):
    """A column of one ERP source whose values should all exist in a column of another."""

    name: str
    source: str
    column: str
    master: str
    master_column: str


FOREIGN_KEYS = (
    ForeignKey("parent", "EQUZ", "hequi", "EQUI", "equnr"),
    ForeignKey("version", "EQUZ", "equnr", "EQUI", "equnr"),
    ForeignKey("text", "EQKT", "objkey", "EQUI", "equnr"),
    ForeignKey("location", "EQUZ", "iloan", "ILOA", "iloan"),
    ForeignKey("address", "ILOA", "adrnr", "ADRC", "addrnumber"),
    ForeignKey("country", "ADRC", "country", "T005T", "land1"),
    ForeignKey("link", "EQST", "equnr", "EQUI", "equnr"),
    ForeignKey("bom", "EQST", "stlnr", "STPO", "stlnr"),
    ForeignKey("material", "STPO", "idnrk", "MARA", "matnr"),
    ForeignKey("amount", "A909", "knumh", "KONP", "knumh"),
    ForeignKey("class", "AUSP", "objek", "INOB", "cuobj"),
)


def audit_source_keys(landing: Landing) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows in each ERP source."""
    key_counts = union_all(
        _count_rows_per_key(landing.source(name), name, keys)
        for name, keys in SOURCE_KEYS.items()
    )
    # Add a zero-count placeholder per source so that empty sources still appear in the report.
    placeholders = landing.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SOURCE_KEYS))).alias("source"),
        F.lit(False).alias("whole"),
        F.lit(0).alias("rows"),
    )
    has_complete_key = F.col("whole")
    return (
        key_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(~has_complete_key, F.col("rows"))).alias("null_key_rows"),
            F.count_if(has_complete_key).alias("distinct_keys"),
            F.count_if(has_complete_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_complete_key & F.col("conflicting")).alias(
                "conflicting_keys"
            ),
        )
    )


def _count_rows_per_key(df: DataFrame, source: str, keys: Sequence[str]) -> DataFrame:
    """Count rows per key and flag conflicts, comparing 64-bit row hashes to avoid shuffling long text columns."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = "".join(
        f", {name}, isnull({name})"
        for name in df.columns
        if name not in (*keys, "loaded_at")
    )
    return (
        df.selectExpr(*keys, f"xxhash64(0{hash_args}) AS content")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
        .select(
            F.lit(source).alias("source"),
            F.concat(*keys).isNotNull().alias("whole"),
            "rows",
            "conflicting",
        )
    )


def find_dangling_ids(
    landing: Landing, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return foreign key values missing from their master table, with the number of referencing rows."""

    def select_ids(
        fk: ForeignKey, source: str, column: str, is_master: bool
    ) -> DataFrame:
        df = landing.source(source).filter(is_not_blank(column))
        return df.select(F.lit(fk.name), column, F.lit(is_master)).toDF(
            "reference", "missing_id", "is_master"
        )

    source_ids = [select_ids(fk, fk.source, fk.column, False) for fk in foreign_keys]
    master_ids = [
        select_ids(fk, fk.master, fk.master_column, True) for fk in foreign_keys
    ]
    return (
        union_all(source_ids + master_ids)
        .groupBy("reference", "missing_id")
        .agg(F.count("*").alias("row_count"), F.bool_or("is_master").alias("found"))
        .filter(~F.col("found"))
        .drop("found")
    )


def find_description_gaps(
    landing: Landing, rules: MartRules = DEFAULT_RULES
) -> DataFrame:
    """Find equipment and materials without exactly one distinct non-blank description in the mart's language."""
    is_mart_language = F.col("spras") == rules.language

    def union_objects_and_texts(
        kind: str, objects: DataFrame, texts: DataFrame
    ) -> DataFrame:
        master_keys = objects.toDF("objkey").withColumn("known", F.lit(True))
        descriptions = texts.filter(is_not_blank("txt")).select(
            "objkey",
            F.when(is_mart_language, F.col("txt")).alias("text"),
            F.when(~is_mart_language, F.col("spras")).alias("other_language"),
        )
        return master_keys.unionByName(
            descriptions, allowMissingColumns=True
        ).withColumn("kind", F.lit(kind))

    equipment = union_objects_and_texts(
        "equipment", landing.source("EQUI").select("equnr"), landing.source("EQKT")
    )
    materials = union_objects_and_texts(
        "material", landing.source("MARA").select("matnr"), landing.source("MAKT")
    )
    issue = F.when(F.col("english_texts") == 0, "missing").otherwise("ambiguous")
    return (
        equipment.unionByName(materials)
        .groupBy("kind", "objkey")
        .agg(
            F.bool_or("known").alias("known"),
            F.count_distinct("text").alias("english_texts"),
            F.array_join(F.sort_array(F.collect_set("other_language")), ",").alias(
                "other_languages"
            ),
        )
        .filter("known AND english_texts <> 1")
        .select(
            "kind", "objkey", issue.alias("issue"), "english_texts", "other_languages"
        )
    )
