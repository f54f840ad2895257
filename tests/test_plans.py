"""Tests for the physical plan properties that keep jobs efficient at scale."""

import re

import pytest

from duskline.queries import audit, clustering, disparity, ingest, preparation


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(query):
        query(spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return {
        column
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_twilight_stops_uses_single_pruned_scan_without_shuffle(plan_of):
    plan = plan_of(disparity.twilight_stops)
    assert count_shuffles(plan) == 0
    assert "In(subject_race, [Black,White])" in plan
    assert get_scanned_columns(plan).isdisjoint(
        {"incident_year", "incident_reason", "received_at", "city"}
    )
    assert plan.count("20$3-$1-$2") == 1, "dates should be parsed once per row"


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (disparity.population_gap, {"dept_id", "subject_race", "race", "pop_pct"}),
        (
            disparity.officer_subject_matrix,
            {"dept_id", "subject_race", "officer_race", "race", "pop_pct"},
        ),
        (audit.race_spelling_crosswalk, {"subject_race"}),
    ],
)
def test_share_queries_prune_columns_and_shuffle_only_partial_counts(
    plan_of, query, columns
):
    plan = plan_of(query)
    assert (count_shuffles(plan), get_scanned_columns(plan)) == (1, columns)
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        audit.sample_fixed_size,
        preparation.outlier_fence_sequential,
        preparation.encode_categories,
        preparation.standard_scale,
        clustering.kmeans_from_start_centres,
    ],
)
def test_fitted_transforms_run_in_jvm_without_shuffle_or_join(plan_of, query):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [ingest.race_coverage_by_file, audit.classify_sources, disparity.term_disparity],
)
def test_file_and_term_queries_avoid_python_udfs_and_nested_loop_joins(plan_of, query):
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan_of(query))
