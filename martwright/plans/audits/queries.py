"""Entry points for running audits on a directory of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.audits.landing import (
    find_dangling_ids,
    audit_source_keys,
    find_description_gaps,
)
from martwright.sources.landing import Landing


def landing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each of the 16 ERP sources."""
    return audit_source_keys(Landing.in_folder(spark, data_dir))


def landing_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the landing tables that are missing from their master table."""
    return find_dangling_ids(Landing.in_folder(spark, data_dir))


def english_text_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment and materials whose English description is missing or ambiguous."""
    return find_description_gaps(Landing.in_folder(spark, data_dir))
