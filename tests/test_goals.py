import pytest

from boxscore.plans import goals as G
from boxscore.plans import goals_sql as S
from tests.oracle import assert_same

CASES = [
    ("goal_load_legacy", G.goal_load_legacy, S.GOAL_LOAD_LEGACY_SQL),
    ("goal_load_unit_era", G.goal_load_unit_era, S.GOAL_LOAD_UNIT_ERA_SQL),
    ("goal_load_department_era", G.goal_load_department_era, S.GOAL_LOAD_DEPARTMENT_ERA_SQL),
    ("goal_table_rebuild", G.goal_table_rebuild, S.GOAL_TABLE_REBUILD_SQL),
    ("goal_year_reload", G.goal_year_reload, S.GOAL_YEAR_RELOAD_SQL),
    ("goal_conflicts", G.goal_conflicts, S.GOAL_CONFLICTS_SQL),
    ("compare_goal_domains", G.compare_goal_domains, S.COMPARE_GOAL_DOMAINS_SQL),
    ("overall_goal_listing", G.overall_goal_listing, S.OVERALL_GOAL_LISTING_SQL),
    ("compare_vocabularies", G.compare_vocabularies, S.COMPARE_VOCABULARIES_SQL),
    ("map_goal_units", G.map_goal_units, S.MAP_GOAL_UNITS_SQL),
    ("goal_key_observations", G.goal_key_observations, S.GOAL_KEY_OBSERVATIONS_SQL),
    ("unit_goal_resolution", G.unit_goal_resolution, S.UNIT_GOAL_RESOLUTION_SQL),
    ("service_line_goal_resolution", G.service_line_goal_resolution,
     S.SERVICE_LINE_GOAL_RESOLUTION_SQL),
    ("overall_goal_resolution", G.overall_goal_resolution, S.OVERALL_GOAL_RESOLUTION_SQL),
    ("goal_mapping_audit", G.goal_mapping_audit, S.GOAL_MAPPING_AUDIT_SQL),
    ("goal_level_stack", G.goal_level_stack, S.GOAL_LEVEL_STACK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), root, sql, name)
