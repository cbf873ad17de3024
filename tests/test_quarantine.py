"""Jobs keep what they reject: sound and quarantined rows are all rows of the table."""

import uuid

import pytest
from pyspark.sql import functions as F

from mlyard.operators.quarantine import checked, missing, reopen
from mlyard.plans import census, shots, songs
from mlyard.session import shared_dir
from mlyard.sources.tables import read_table
from tests.conftest import data_dir

SONG_JOBS = [songs.era_logistic_cv, songs.era_logistic_pca_cv, songs.year_ridge_cv, songs.year_ridge_pca_cv, songs.era_gbt_cv, songs.era_gbt_pca_cv]


def new_folder(spark):
    return f"{shared_dir(spark)}/checked-{uuid.uuid4().hex}"


@pytest.mark.parametrize("job", SONG_JOBS, ids=lambda j: j.__name__)
def test_song_jobs(spark, job):
    folder, store = data_dir("sf0.01"), new_folder(spark)
    report = job(spark, folder, store).collect()
    kept = reopen(spark, store)
    sound, bad = kept.rows, kept.quarantine
    every = songs.songs(spark, folder)
    assert sum(r["n_rows"] for r in report) == sound.count()
    assert sound.select(every.columns).unionByName(bad.select(every.columns)).exceptAll(every).isEmpty()
    assert sound.count() + bad.count() == every.count()
    unknown = F.col("year").isNull() | (F.col("year") == 0)
    assert bad.count() > 0 and bad.where(unknown != F.col("problem").contains("unknown year")).isEmpty()
    assert bad.where("problem = 'missing avg03'").where("avg03 IS NOT NULL OR avg04 IS NULL").isEmpty()


@pytest.mark.parametrize("job", [shots.shots_kmeans_save, shots.shots_gmm_save], ids=lambda j: j.__name__)
def test_shot_jobs(spark, tmp_path, job):
    folder, store = str(tmp_path), new_folder(spark)
    given = read_table(spark, data_dir("sf0.001"), "tv_shots")
    some = given.where("shot_id % 5 = 0 AND size(idx) > 1")  # malformed rows made up for the test
    broken = some.withColumn("idx", F.reverse("idx")).unionByName(some.withColumn("val", F.slice("val", 1, 1)))
    given.unionByName(broken).write.parquet(f"{folder}/tv_shots.parquet")
    report = job(spark, folder, store).collect()
    kept = reopen(spark, store)
    sound, bad = kept.rows, kept.quarantine
    every = shots.shots(spark, folder, shots.SHOT_FACTS)
    assert len(report) == 2 and sound.count() + bad.count() == every.count()
    assert sound.select(every.columns).unionByName(bad.select(every.columns)).exceptAll(every).isEmpty()
    if "n_rows" in report[0]:
        assert sum(r["n_rows"] for r in report) == sound.select("shot_id").distinct().count()
    differ = F.size("idx") != F.size("val")
    assert bad.count() > 0 and bad.where(differ != F.col("problem").contains("values")).isEmpty()


def test_census_export(spark):
    folder, store = data_dir("sf0.01"), new_folder(spark)
    exported = census.census_encode_export(spark, folder, store)
    kept = reopen(spark, store)
    sound, bad = kept.rows, kept.quarantine
    assert exported.count() == sound.count() and bad.count() > 0
    assert sound.count() + bad.count() == census.census(spark, folder).count()
    assert bad.where("problem = 'missing age'").where("age IS NOT NULL").isEmpty()


def test_problems_are_listed_and_columns_kept(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "x", None), (3, "x", "y")], "id int, a string, b string")
    problems = [missing(["a", "b"]), F.when(F.col("id") == 1, F.lit("first"))]
    parts = checked(rows, problems, new_folder(spark))
    assert parts.rows.collect() == [(3, "x", "y")]
    assert sorted(parts.quarantine.collect()) == [(1, None, None, "missing a, b; first"), (2, "x", None, "missing b")]
    assert checked(rows.limit(0), problems).rows.columns == rows.columns
