"""Report file formats, promotion and grading rules, penguin encoding, landing ingest."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import inventory as inv
from tessera.operators.models import grade_auc
from tessera.operators.taxi import mark_best
from tessera.operators.trips import TRIP_SCHEMA
from tessera.plans.trips import ingest_landing
from tessera.sources.sinks import read_latest, write_version


def test_manifest_has_header_in_every_shard(spark, tmp_path):
    df = spark.createDataFrame([(f"https://example.org/o{i}", i + 1) for i in range(40)], "url string, size_bytes bigint")
    out = str(tmp_path / "manifest")
    inv.write_manifest(df.repartition(3), out)
    shards = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(shards) == 3
    lines = []
    for shard in shards:
        text = open(shard, encoding="utf-8").read().splitlines()
        assert text[0] == "TsvHttpData-1.0"
        lines += text[1:]
    assert sorted(lines) == sorted(f"https://example.org/o{i}\t{i + 1}" for i in range(40))


def test_mark_best_ties_and_threshold(spark):
    metrics = spark.createDataFrame(
        [(1, 1.0, 2.0, 0.6), (2, 1.0, 2.0, 0.7), (3, 1.0, 2.0, 0.7)], "trial_id int, mean_absolute_error double, mean_squared_error double, r2_score double"
    )
    rows = {r.trial_id: r for r in mark_best(metrics).collect()}
    assert rows[2].is_best and rows[2].promoted and not rows[3].is_best
    low = spark.createDataFrame([(1, 1.0, 2.0, 0.5)], "trial_id int, mean_absolute_error double, mean_squared_error double, r2_score double")
    r = mark_best(low).first()
    assert r.is_best and not r.promoted


def test_grade_boundaries_are_strict(spark):
    df = spark.createDataFrame([(0.9,), (0.90001,), (0.8,), (0.7,), (0.6,), (0.61,), (None,)], "auc double")
    got = [r.g for r in df.select(grade_auc(F.col("auc")).alias("g")).collect()]
    assert got == ["fair", "good", "decent", "not great", "poor", "not great", "poor"]


def test_penguin_encoding(spark):
    rows = [
        ("Gentoo penguin (Pygoscelis papua)", "Biscoe", 1.0, 2.0, 3.0, 4.0, "MALE"),
        ("Unknown", "Atlantis", 3.0, 4.0, 5.0, 6.0, "FEMALE"),
        ("Adelie Penguin (Pygoscelis adeliae)", "Dream", None, 1.0, 1.0, 1.0, "NA"),
    ]
    df = spark.createDataFrame(rows, "species string, island string, culmen_length_mm double, culmen_depth_mm double, flipper_length_mm double, body_mass_g double, sex string")
    clean = feat.drop_missing(df)
    assert clean.count() == 2
    stats = feat.load_stats(feat.column_stats(clean, feat.PENGUIN_NUMERIC))
    ex = {r.species: r for r in feat.penguin_examples(clean, stats).collect()}
    assert ex["Gentoo penguin (Pygoscelis papua)"].label_onehot == [0.0, 0.0, 1.0]
    assert ex["Unknown"].label_onehot == [0.0, 0.0, 0.0]
    assert ex["Gentoo penguin (Pygoscelis papua)"].features[4:] == [1.0, 1.0]
    assert ex["Unknown"].features[4:] == [-1.0, 0.0]
    assert abs(ex["Unknown"].features[0] - 0.70710677) < 1e-6


def test_landing_ingest_claims_archives_and_resumes(spark, tmp_path):
    landing, interim, archive, table = (str(tmp_path / n) for n in ("landing", "interim", "archive", "trips"))
    write_version(spark.createDataFrame([], TRIP_SCHEMA), table, 0)
    os.makedirs(landing)
    # made-up trip lines for the test
    header = "Trip Id,Trip  Duration,Start Station Id,Start Time,Start Station Name,End Station Id,End Time,End Station Name,Bike Id,User Type"
    with open(os.path.join(landing, "a.csv"), "w") as f:
        f.write(header + "\n10000001,60,7000,1/2/2020 7:03,A,7001,1/2/2020 8:03,B,5,Member\n")
    with open(os.path.join(landing, "notes.txt"), "w") as f:
        f.write("not a csv\n")
    assert ingest_landing(spark, landing, interim, archive, table)
    assert read_latest(spark, table).count() == 1
    assert os.listdir(archive) == ["a.csv"] and os.listdir(landing) == ["notes.txt"]
    assert not ingest_landing(spark, landing, interim, archive, table)
    assert read_latest(spark, table).count() == 1
    # a run that stopped while writing version 2 left its claim and an unfinished table
    os.makedirs(os.path.join(interim, "version=2"))
    os.makedirs(os.path.join(table, "version=2"))
    with open(os.path.join(interim, "version=2", "b.csv"), "w") as f:
        f.write(header + "\n10000002,60,7000,1/2/2020 7:03,A,7001,1/2/2020 8:03,B,5,Member\n10000003,60\n")
    assert ingest_landing(spark, landing, interim, archive, table)
    assert [r.Trip_Id for r in read_latest(spark, table).collect()] == [10000002]
    assert sorted(os.listdir(archive)) == ["a.csv", "b.csv"]
    # one that stopped before archiving left files whose rows are in the table already
    os.rename(os.path.join(archive, "b.csv"), os.path.join(interim, "version=2", "b.csv"))
    assert not ingest_landing(spark, landing, interim, archive, table)
    assert [r.Trip_Id for r in read_latest(spark, table).collect()] == [10000002]
    assert sorted(os.listdir(archive)) == ["a.csv", "b.csv"]
