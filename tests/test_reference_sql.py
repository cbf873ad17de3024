"""Every job that has a SQL statement of its result matches DuckDB on the raw tables."""

import pytest

from mlyard.plans import census, shots, songs, streams
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (songs.era_label, songs.ERA_LABEL_SQL),
    (songs.year_target, songs.YEAR_TARGET_SQL),
    (songs.assemble_timbre_vector, songs.ASSEMBLE_TIMBRE_VECTOR_SQL),
    (songs.keyed_split, songs.KEYED_SPLIT_SQL),
    (songs.fold_assign, songs.FOLD_ASSIGN_SQL),
    (songs.split_balance_report, songs.SPLIT_BALANCE_REPORT_SQL),
    (songs.timbre_column_stats, songs.TIMBRE_COLUMN_STATS_SQL),
    (songs.auc_exact, songs.AUC_EXACT_SQL),
    (census.income_label, census.INCOME_LABEL_SQL),
    (census.drop_encoded_sources, census.DROP_ENCODED_SOURCES_SQL),
    (census.attach_indicator_block, census.ATTACH_INDICATOR_BLOCK_SQL),
    (census.census_levels, census.CENSUS_LEVELS_SQL),
    (census.census_one_hot, census.CENSUS_ONE_HOT_SQL),
    (census.census_dummy_code, census.CENSUS_DUMMY_CODE_SQL),
    (census.census_value_audit, census.CENSUS_VALUE_AUDIT_SQL),
    (census.census_encode_export, census.CENSUS_ENCODE_EXPORT_SQL),
    (census.assemble_encoded_vector, census.ASSEMBLE_ENCODED_VECTOR_SQL),
    (shots.shots_l2_normalize, shots.SHOTS_L2_NORMALIZE_SQL),
    (shots.shots_max_normalize, shots.SHOTS_MAX_NORMALIZE_SQL),
    (shots.shots_feature_profile, shots.SHOTS_FEATURE_PROFILE_SQL),
    (shots.kmeans_cost, shots.KMEANS_COST_SQL),
    (streams.ingest_shots_stream, shots.INGEST_SHOTS_STREAM_SQL),
    (streams.channel_ad_load_stream, streams.CHANNEL_AD_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)
