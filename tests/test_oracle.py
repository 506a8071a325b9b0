"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from duetto.plans import catalog, entities, graph, layout, network, rosters
from duetto.plans import reference_sql as sql

CASES = {
    "roster_entities": (entities.roster_entities, sql.ROSTER_ENTITIES_SQL),
    "best_match": (entities.best_match, sql.BEST_MATCH_SQL),
    "index_roster": (entities.index_roster, sql.INDEX_ROSTER_SQL),
    "unresolved_seeds": (entities.unresolved_seeds, sql.UNRESOLVED_SEEDS_SQL),
    "duplicate_resolutions": (entities.duplicate_resolutions, sql.DUPLICATE_RESOLUTIONS_SQL),
    "read_releases": (catalog.read_releases, sql.READ_RELEASES_SQL),
    "cap_releases": (catalog.cap_releases, sql.CAP_RELEASES_SQL),
    "count_releases": (catalog.count_releases, sql.COUNT_RELEASES_SQL),
    "capped_catalogues": (catalog.capped_catalogues, sql.CAPPED_CATALOGUES_SQL),
    "flatten_credits": (catalog.flatten_credits, sql.FLATTEN_CREDITS_SQL),
    "count_collaborations": (graph.count_collaborations, sql.COUNT_COLLABORATIONS_SQL),
    "collaboration_edges": (graph.collaboration_edges, sql.COLLABORATION_EDGES_SQL),
    "asymmetric_pairs": (graph.asymmetric_pairs, sql.ASYMMETRIC_PAIRS_SQL),
    "graph_summary": (graph.graph_summary, sql.GRAPH_SUMMARY_SQL),
    "global_collaboration_edges": (graph.global_collaboration_edges, sql.GLOBAL_COLLABORATION_EDGES_SQL),
    "top_collaborators": (graph.top_collaborators, sql.TOP_COLLABORATORS_SQL),
    "strongest_pairs": (graph.strongest_pairs, sql.STRONGEST_PAIRS_SQL),
    "isolated_entities": (graph.isolated_entities, sql.ISOLATED_ENTITIES_SQL),
    "entity_roster_memberships": (graph.entity_roster_memberships, sql.ENTITY_ROSTER_MEMBERSHIPS_SQL),
    "degree_distribution": (graph.degree_distribution, sql.DEGREE_DISTRIBUTION_SQL),
    "matrix_to_cells": (layout.matrix_to_cells, sql.MATRIX_TO_CELLS_SQL),
    "node_strength": (layout.node_strength, sql.NODE_STRENGTH_SQL),
    "graph_scale": (layout.graph_scale, sql.GRAPH_SCALE_SQL),
    "neighbor_order": (layout.neighbor_order, sql.NEIGHBOR_ORDER_SQL),
    "group_intervals": (layout.group_intervals, sql.GROUP_INTERVALS_SQL),
    "pair_reciprocals": (layout.pair_reciprocals, sql.PAIR_RECIPROCALS_SQL),
    "hover_popularity": (layout.hover_popularity, sql.HOVER_POPULARITY_SQL),
    "viewer_paths": (layout.viewer_paths, sql.VIEWER_PATHS_SQL),
    "enrich_profiles": (network.roster_profiles, sql.ENRICH_PROFILES_SQL),
    "read_search_results": (entities.read_search_results, sql.READ_SEARCH_RESULTS_SQL),
    "project_entity": (entities.project_entity, sql.PROJECT_ENTITY_SQL),
    "normalize_kind": (entities.normalize_kind, sql.NORMALIZE_KIND_SQL),
    "recode_labels": (entities.recode_labels, sql.RECODE_LABELS_SQL),
    "attach_catalog": (catalog.attach_catalog, sql.ATTACH_CATALOG_SQL),
    "collect_titles": (catalog.collect_titles, sql.COLLECT_TITLES_SQL),
    "require_recording": (catalog.require_recording, sql.REQUIRE_RECORDING_SQL),
    "drop_self_pairs": (catalog.drop_self_pairs, sql.DROP_SELF_PAIRS_SQL),
    "restrict_to_roster": (catalog.restrict_to_roster, sql.RESTRICT_TO_ROSTER_SQL),
    "densify": (graph.densify, sql.DENSIFY_SQL),
    "adjacency_vectors": (graph.adjacency_vectors, sql.ADJACENCY_VECTORS_SQL),
    "pair_key": (graph.pair_key, sql.PAIR_KEY_SQL),
    "triangle_counts": (graph.triangle_counts, sql.TRIANGLE_COUNTS_SQL),
    "drop_empty_pairs": (layout.drop_empty_pairs, sql.DROP_EMPTY_PAIRS_SQL),
    "orient_pairs": (layout.orient_pairs, sql.ORIENT_PAIRS_SQL),
    "rank_chords": (layout.rank_chords, sql.RANK_CHORDS_SQL),
    "collaborations_by_year": (graph.collaborations_by_year, sql.COLLABORATIONS_BY_YEAR_SQL),
    "new_collaborations": (rosters.new_collaborations, sql.NEW_COLLABORATIONS_SQL),
    "plan_catalogue_requests": (rosters.plan_catalogue_requests, sql.MISSING_PAGES_SQL),
    "homonym_corrections": (rosters.homonym_corrections, sql.NAMESAKE_CORRECTIONS_SQL),
    "shared_songs": (rosters.shared_songs, sql.SHARED_SONGS_SQL),
    "suggest_roster_members": (lambda *a: rosters.suggest_roster_members(*a).drop("name"), sql.SUGGESTED_MEMBERS_SQL),
    "whole_catalogue_edges": (rosters.whole_catalogue_edges, sql.WHOLE_CATALOGUE_EDGES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, query = CASES[name]
    df = job(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck(folder), query, df.columns)
    assert got == want, diff(got, want)
