"""Tests for the ML models: expected output rows, accuracy on held-out data, and no target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import mean, median

import pandas as pd
import pytest

from martwright.operators.skew import TASK_ROWS_CONF
from martwright.plans.boms.classification import SPARE_ATTRIBUTES
from martwright.plans.hospitals.queries import hospital_saturation_forecast
from martwright.plans.hospitals.saturation import forecast_with_saturation
from martwright.plans.hospitals.sql import SATURATION_TARGETS_SQL
from martwright.plans.models import missing_parts, queries, sql
from martwright.plans.models.attributes import suggest_attributes
from martwright.plans.models.prices import estimate_prices
from martwright.plans.models.spare_flags import score_spare_parts
from tests.support import (
    assert_same_rows,
    make_df,
    make_landing_df,
    make_landing,
    collect_sorted,
    run_duckdb_sql,
    settings,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sf0.01", "dirty", "empty"], indirect=True
)
ATTRIBUTES = [attribute.text for attribute in SPARE_ATTRIBUTES]


def has_signal(data_dir):
    """Return whether the dataset has a learnable signal. Only the sample data does; the dirty data is noise."""
    return data_dir.endswith("sf0.01")


def collect_and_check_rows(result_df, data_dir, reference_sql):
    """Collect and return the rows, asserting that their leading columns match the reference SQL output."""
    columns, expected = run_duckdb_sql(data_dir, reference_sql)
    rows = result_df.collect()
    assert result_df.columns[: len(columns)] == columns
    assert_same_rows([row[: len(columns)] for row in rows], expected)
    return rows


@parametrize_datasets
def test_saturation_forecast_beats_naive_baseline(spark, data_dir):
    rows = collect_and_check_rows(
        hospital_saturation_forecast(spark, data_dir), data_dir, SATURATION_TARGETS_SQL
    )
    assert all(0 <= row.predicted < math.inf for row in rows)
    if has_signal(data_dir):
        labeled_rows = [row for row in rows if row.actual is not None]
        model_error, baseline_error = (
            mean(
                abs(row[prediction_col] - row.actual) / (row.actual + 1)
                for row in labeled_rows
            )
            for prediction_col in ("predicted", "last_known")
        )
        assert model_error < 0.6 * baseline_error


@pytest.mark.parametrize("rate", [0.43, 0.5, 0.57])
def test_saturation_forecast_plateaus_despite_outlier_and_ignores_years_after_cutoff(
    spark, rate
):
    *train_counts, _, _, actual_2022 = [
        round(500 / (1 + math.exp(-rate * (year - 2015)))) for year in range(2010, 2023)
    ]
    variants = {
        "plain": train_counts,
        "later": [*train_counts, 9999],
        "typo": [*train_counts[:7], 4, *train_counts[8:]],
        "zero": [0] * 10,
    }
    rows = [
        dict(country=country, report_year=year, hospitals=count)
        for country, counts in variants.items()
        for year, count in enumerate(counts, 2010)
    ]
    forecast_df = forecast_with_saturation(
        make_landing_df(spark, "hospital_years", rows)
    ).where("report_year = 2022")
    predicted = dict(collect_sorted(forecast_df, "country", "predicted"))
    assert (
        predicted["later"] == predicted["plain"] == pytest.approx(actual_2022, rel=0.05)
    )
    assert predicted["typo"] == pytest.approx(actual_2022, rel=0.05)
    assert predicted["zero"] == 0


@parametrize_datasets
def test_price_estimates_are_within_tolerance(spark, data_dir):
    rows = collect_and_check_rows(
        queries.list_price_estimates(spark, data_dir), data_dir, sql.PRICE_LABELS_SQL
    )
    assert all(0 < row.estimate < math.inf for row in rows)
    if has_signal(data_dir):
        assert (
            median(
                abs(row.estimate / float(row.list_price) - 1)
                for row in rows
                if row.list_price
            )
            < 0.15
        )


def test_single_priced_material_has_no_target_leakage(spark):
    landing = make_landing(
        spark,
        material_records=[
            dict(tabname="MBEW", matnr="M", stprs=price) for price in (3, 4)
        ],
        price_records=[
            dict(
                tabname="A909",
                knumh="K",
                matnr="M",
                kschl="PR00",
                vkorg="1100",
                datbi="99991231",
            ),
            dict(tabname="KONP", knumh="K", kunnr="", kbetr=100),
        ],
    )
    assert collect_sorted(estimate_prices(landing)) == [("M", 100, 4.0)]


@parametrize_datasets
def test_most_suggested_attributes_match_labels(spark, data_dir):
    rows = collect_and_check_rows(
        queries.spare_attribute_suggestions(spark, data_dir),
        data_dir,
        sql.MOST_COMMON_ATTRIBUTES_SQL,
    )
    assert all(
        row.suggested_attribute in ATTRIBUTES and 0 <= row.confidence <= 1
        for row in rows
    )
    if has_signal(data_dir):
        assert (
            mean(
                row.suggested_attribute == row.usual_attribute
                for row in rows
                if row.usual_attribute
            )
            > 0.5
        )


def test_attribute_suggestion_has_no_target_leakage(spark):
    words_df = make_df(
        spark, "idnrk string, word string", [(f"M{i}", "seal") for i in range(20)]
    )
    other_materials = [(f"M{i}", ATTRIBUTES[2]) for i in range(1, 20)]
    suggestions = set()
    for own_label in (ATTRIBUTES[5], None):
        materials_df = make_df(
            spark,
            "idnrk string, usual_attribute string",
            [("M0", own_label), *other_materials],
        )
        suggestions.add(
            suggest_attributes(materials_df, words_df).where("idnrk = 'M0'").first()[2:]
        )
    assert [attribute for attribute, _ in suggestions] == [ATTRIBUTES[2]]


@parametrize_datasets
def test_spare_scores_rank_spares_first(spark, data_dir):
    rows = collect_and_check_rows(
        queries.spare_flag_scores(spark, data_dir), data_dir, sql.NEW_ITEM_FLAGS_SQL
    )
    assert all(0 <= row.score <= 1 for row in rows)
    if has_signal(data_dir):
        labeled_rows = [row for row in rows if row.is_spare is not None]
        positive_ranks = pd.Series([row.score for row in labeled_rows]).rank()[
            [row.is_spare for row in labeled_rows]
        ]
        area_under_roc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(labeled_rows) - len(positive_ranks)
        )
        assert area_under_roc > 0.7


@pytest.mark.parametrize(
    "old_flags",
    [[], ["X"], ["", "X", "X"]],
    ids=["nothing to learn", "one class", "both"],
)
def test_new_flags_do_not_affect_spare_scores(spark, old_flags):
    words_df = make_df(spark, "idnrk string, word string", [("M", "seal")])
    old_lines = [dict(stlkn=f"old{i}", erskz=flag) for i, flag in enumerate(old_flags)]
    scores = []
    for flag in ("X", ""):
        new_lines = [
            dict(stlkn=node, erskz=flag, loaded_at=datetime(2023, 1, 1))
            for node in ("old0", "new")
        ]
        scored_df = score_spare_parts(
            make_landing_df(spark, "bom_lines", old_lines + new_lines),
            words_df,
            date(2023, 1, 1),
        )
        scores.append(scored_df.where("stlkn = 'new'").first().score)
    assert 0.5 <= scores[0] <= 1
    assert scores[0] == pytest.approx(scores[1])


@parametrize_datasets
def test_missing_part_suggestions_beat_popularity_baseline(spark, data_dir):
    known = defaultdict(set)
    held_out = defaultdict(set)
    suggested = defaultdict(list)
    for bom, material, is_known in run_duckdb_sql(data_dir, sql.BOM_MATERIALS_SQL)[1]:
        (known if is_known else held_out)[bom].add(material)
    usage_counts = Counter(
        material for materials in known.values() for material in materials
    )
    for bom, rank, material, known_count in collect_sorted(
        queries.bom_missing_part_suggestions(spark, data_dir)
    ):
        assert (rank, known_count) == (len(suggested[bom]) + 1, len(known[bom]))
        assert (
            material in usage_counts
            and material not in known[bom]
            and material not in suggested[bom]
        )
        suggested[bom].append(material)
    assert all(
        len(suggested[bom]) == min(5, len(usage_counts) - len(known[bom]))
        for bom in known
    )

    if has_signal(data_dir):
        popular_materials = sorted(
            usage_counts, key=lambda material: (-usage_counts[material], material)
        )
        baseline = {
            bom: [
                material for material in popular_materials if material not in known[bom]
            ][:5]
            for bom in known
        }
        model_hits, baseline_hits = (
            sum(bool(held_out[bom] & set(predictions[bom])) for bom in known)
            for predictions in (suggested, baseline)
        )
        assert model_hits >= 2 * baseline_hits


def test_candidates_exclude_materials_in_every_bom_of_cluster(spark):
    pairs = [(bom, material) for bom in "ABC" for material in "wxy"] + [("A", "z")]
    known_df = make_df(spark, "stlnr string, idnrk string", pairs)
    boms_df = (
        known_df.groupBy("stlnr")
        .count()
        .selectExpr("stlnr", "count AS known_materials", "array(7L) AS clusters")
    )
    candidates_df, count = missing_parts._get_cluster_candidates(
        known_df, boms_df, 0.15
    )
    assert (collect_sorted(candidates_df, "stlnr", "idnrk"), count) == (
        [(bom, "z") for bom in "ABC"],
        3,
    )


def test_missing_parts_are_unchanged_when_boms_and_clusters_are_split(
    spark, monkeypatch
):
    pairs = [
        (bom, material)
        for bom in range(90)
        for material in range(12)
        if (bom + material) % 7
    ]
    pairs += [(90, material) for material in range(200)]
    lines_df = make_landing_df(
        spark,
        "bom_lines",
        [dict(stlnr=str(bom), idnrk=str(material)) for bom, material in pairs],
    )
    unsplit_rows = collect_sorted(missing_parts.suggest_missing_parts(lines_df))
    assert len(unsplit_rows) == 90 * 5
    monkeypatch.setattr(missing_parts, "_SLICE_PAIRS", 50)
    with settings(spark, {TASK_ROWS_CONF: "20"}):
        assert (
            collect_sorted(missing_parts.suggest_missing_parts(lines_df))
            == unsplit_rows
        )
