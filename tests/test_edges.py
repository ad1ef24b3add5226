"""Hand-made rows for the rules that are easy to get wrong.

All patients, stays and readings below are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT
from cohortlab.operators import metrics as Me
from cohortlab.operators import selection as S
from cohortlab.operators.scan import By, carry_last, running_sum
from cohortlab.plans import queries as Q
from cohortlab.sources.tables import SCHEMAS

T0 = datetime(2020, 1, 1, 8, 0)


def unit(person, enc, visit, adm, dis, unit_name="Medical ICU", kdigo=1, flag=1):
    return (person, enc, visit, adm, dis, unit_name, kdigo, flag)


def test_readmission_window_edges(spark, tmp_tables):
    a1 = T0
    a2 = a1 + timedelta(days=30, hours=23, minutes=59)  # floors to 30 days: counts
    a3 = a2 + timedelta(days=31)  # exactly 31 days: does not count
    a4 = a3 - timedelta(hours=5)  # next by number but admitted earlier: counts
    d = tmp_tables({
        "unit_stays": [
            unit(1, 10, 100, a1, a1 + timedelta(days=2)),
            unit(1, 11, 101, a2, a2 + timedelta(days=2)),
            unit(1, 12, 102, a3, a3 + timedelta(days=2)),
            unit(1, 13, 103, a4, a4 + timedelta(days=1)),
        ]
    })
    got = {r["encounter"] for r in Q.readmission_labels(spark, d).collect()}
    assert got == {10, 12}
    gaps = {r["encounter"]: r["gap_days"] for r in Q.days_to_next_admission(spark, d).collect()}
    assert gaps == {10: 30, 11: 31, 12: -1}


def test_aki_links_and_death_rules(spark, tmp_tables):
    adm, dis = T0, T0 + timedelta(days=3)
    d = tmp_tables({
        "unit_stays": [
            unit(1, 10, 100, adm, dis),
            unit(2, 20, 200, adm, dis),
            unit(3, 30, 300, adm, dis),
            unit(4, 40, 400, adm, None),
            unit(5, 50, 500, adm, dis),
            unit(6, 60, 600, adm, dis),
        ],
        "condition_occurrence": [
            (1, 1, 7100001, adm, None, None, "N17.9"),  # exactly at admission, no visit: linked
            (2, 2, 7100002, dis, None, None, "N17.9"),  # exactly at discharge: linked
            (3, 3, 7100003, adm - timedelta(days=300), None, 300, "N17.9"),  # same visit, long before: linked
            (4, 4, 7100004, adm + timedelta(hours=1), None, None, "N17.9"),  # open stay fails the time test
            (5, 5, 7100041, adm + timedelta(hours=1), None, 500, "N18.1"),  # not a kidney-injury code
            (6, 6, 7100005, adm + timedelta(hours=1), None, None, "N17.9"),
        ],
        "death": [(1, None), (2, dis), (6, dis + timedelta(seconds=1))],
    })
    assert {r["encounter"] for r in Q.aki_encounters(spark, d).collect()} == {10, 20, 30, 60}
    assert {r["encounter"] for r in Q.in_stay_death_encounters(spark, d).collect()} == {20}
    assert {r["encounter"] for r in Q.aki_cohort(spark, d).collect()} == {10, 30, 60}


def test_measurement_first_last_and_spread(spark, tmp_tables):
    adm, dis = T0, T0 + timedelta(days=3)
    t1, t2 = adm + timedelta(hours=1), adm + timedelta(hours=2)
    d = tmp_tables({
        "unit_stays": [unit(1, 10, 100, adm, dis), unit(1, 10, 100, adm, dis, "Cardiac ICU")],
        "condition_occurrence": [(1, 1, 7100001, t1, None, 100, "N17.9")],
        "person": [(1, 8507, 1950, 0, 0, None)],
        "measurement": [
            (1, 1, 501, t2, 5.0, None, None, 100),
            (2, 1, 501, t1, 3.0, 0, None, 100),
            (3, 1, 501, None, 9.0, None, None, 100),  # no time: it is the last reading
            (4, 1, 501, t2, float("nan"), None, None, 100),  # NaN is no number
            (5, 1, 502, t1, 7.0, None, None, 100),  # one reading
            (6, 1, 503, t1, None, 44, None, 100),
            (7, 1, 503, t2, None, 45, None, 100),
            (8, 1, 503, t2, None, 46, None, 100),  # same time: the larger id is later
        ],
    })
    stats = {r["measurement_concept_id"]: r for r in Q.continuous_measurement_stats(spark, d).collect()}
    s = stats[501]
    assert (s["first_value"], s["last_value"], s["n_rows"]) == (3.0, 9.0, 6)  # every row counts twice
    assert s["mean_value"] == pytest.approx(17 / 3)
    values = [3.0, 5.0, 9.0] * 2
    mean = sum(values) / 6
    assert s["std_value"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in values) / 5))
    assert stats[502]["std_value"] == 0.0 and stats[502]["n_rows"] == 2
    last = {r["measurement_concept_id"]: r["value_as_concept_id"] for r in Q.last_categorical_measurement(spark, d).collect()}
    assert last == {503: 46}


def test_last_observation_before_discharge(spark, tmp_tables):
    adm, dis = T0, T0 + timedelta(days=3)
    d = tmp_tables({
        "unit_stays": [unit(1, 10, 100, adm, dis)],
        "condition_occurrence": [(1, 1, 7100001, adm, None, 100, "N17.9")],
        "person": [(1, 8507, 1950, 0, 0, None)],
        "observation": [
            (1, 1, 901, adm - timedelta(days=400), 1.0, None, None, None, None),  # earlier history counts
            (2, 1, 901, dis, 2.0, None, None, None, None),  # exactly at discharge counts
            (3, 1, 901, dis, 3.0, None, None, None, None),  # same time, larger id wins
            (4, 1, 901, dis + timedelta(seconds=1), 4.0, None, None, None, None),  # after discharge
            (5, 1, 902, adm, None, " Yes", None, None, None),  # a string is never a feature
            (6, 1, 903, adm, None, None, 0, None, None),  # concept 0 is no value code
            (7, 1, 904, adm, None, None, 77, None, None),
        ],
    })
    last = {r["observation_concept_id"]: r["observation_id"] for r in Q.last_observation_before_discharge(spark, d).collect()}
    assert last == {901: 3, 902: 5, 903: 6, 904: 7}
    feats = {r["feature"]: r["value"] for r in Q.observation_features(spark, d).collect()}
    assert feats == {"last_901": 3.0, "last_904_77": 1.0}


@pytest.mark.parametrize("length", [None, 1, 7, 60, 1000])
def test_scans_split_a_hot_key(spark, length):
    rows = [(1 if i % 3 else 2, i, float(i) if i % 4 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    opts = {"period": length and F.floor(F.col("t") / length)}
    got = carry_last(df, ["k"], [By("t")], F.col("v"), "last_v", **opts)
    got_ex = carry_last(df, ["k"], [By("t")], F.col("v"), "prev_v", inclusive=False, **opts)
    sums = running_sum(df, ["k"], [By("t")], {"n_before": F.lit(1), "s": F.col("v")}, inclusive=False, **opts)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t",
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("b"),
        (F.row_number().over(w) - 1).alias("c"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("d"),
    )
    w_rows = {(r["k"], r["t"]): (r["a"], r["b"], r["c"], r["d"]) for r in want.collect()}
    a = {(r["k"], r["t"]): r["last_v"] for r in got.collect()}
    b = {(r["k"], r["t"]): r["prev_v"] for r in got_ex.collect()}
    c = {(r["k"], r["t"]): (r["n_before"], r["s"]) for r in sums.collect()}
    for key, (wa, wb, wc, wd) in w_rows.items():
        assert a[key] == wa and b[key] == wb and c[key] == (wc, wd)


def test_correlation_rules(spark):
    pairs = spark.createDataFrame(
        [("f1", "f2", 0.96), ("f2", "f3", 0.97), ("f1", "f3", 0.5), ("f3", "f4", None)],
        "feature_a string, feature_b string, abs_r double",
    )
    selected = spark.createDataFrame([("f1",), ("f2",), ("f3",), ("f4",)], "feature string")
    kept = {r[0] for r in S.correlation_prune(selected, pairs, 0.95).collect()}
    assert kept == {"f3", "f4"}

    cells = [(e, "x", float(e)) for e in range(6)] + [(e, "c", 1.0) for e in range(6)]
    cells += [(e, "y", float(e * e)) for e in range(6)] + [(e, "readmission", float(e % 2)) for e in range(6)]
    matrix = spark.createDataFrame(cells, "encounter long, feature string, value double")
    r = {(x["feature_a"], x["feature_b"]): x["abs_r"] for x in S.correlation_matrix(matrix, ["x", "c", "y"]).collect()}
    assert r[("c", "x")] is None and r[("c", "y")] is None
    assert 0 < r[("x", "y")] <= 1


def test_auc_ties_and_one_class(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.9), ("m", 1, 0.7), ("m", 0, 0.2), ("m", 0, 0.7), ("one", 1, 0.3), ("one", 1, 0.5)]
    scores = spark.createDataFrame(rows, "model string, label int, score double")
    auc = {r["model"]: r["auc"] for r in Me.roc_auc(scores).collect()}
    # positives 0.9, 0.7 against negatives 0.9, 0.2, 0.7: wins 0.5 + 1 + 1 + 0 + 1 + 0.5 = 4 of 6
    assert auc["m"] == pytest.approx(4 / 6)
    assert auc["one"] is None
    curve = Me.roc_curve(scores).where("model = 'm'").orderBy(F.col("threshold").desc()).collect()
    assert [(c["fpr"], c["tpr"]) for c in curve] == [(0.0, 0.0), (1 / 3, 0.5), (2 / 3, 1.0), (1.0, 1.0)]


def test_csv_text_reads_back_equal(spark, tmp_path):
    from cohortlab.sources.files import read_csv, write_csv

    texts = ["", None, " a ", 'say "hi"', "back\\slash\\", "two\nlines", "a,b", '""', "é\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    write_csv(df, str(tmp_path / "csv"))
    assert dict(read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == dict(enumerate(texts))


def test_quarantine_holds_surplus_copies(spark):
    from cohortlab.operators.cohort import defective_unit_rows

    t = datetime(2020, 1, 1)
    good, bad = (1, 10, 100, t, t, "icu", 1, 1), (1, 11, None, t, t, "icu", 1, 1)
    df = spark.createDataFrame([good] * 3 + [bad] * 2 + [(2, *good[1:])], SCHEMAS["unit_stays"])
    assert sorted(r["encounter"] for r in defective_unit_rows(df).collect()) == [10, 10, 11, 11]


def test_resume_only_from_the_same_inputs_and_settings(spark, tmp_path):
    from cohortlab.sources.files import inputs_fingerprint, mark_stage, stage_done, write_table

    tables, stage = str(tmp_path / "tables"), str(tmp_path / "stage")
    write_table(spark.range(3), f"{tables}/a.parquet")
    first = inputs_fingerprint(spark, tables, DEFAULT)
    write_table(spark.range(1), stage)
    assert not stage_done(spark, stage, first)
    mark_stage(spark, stage, first)
    assert stage_done(spark, stage, first) and spark.read.parquet(stage).count() == 1
    assert inputs_fingerprint(spark, tables, DEFAULT.with_(seed=1)) != first
    write_table(spark.range(4), f"{tables}/a.parquet")
    assert inputs_fingerprint(spark, tables, DEFAULT) != first
    write_table(spark.range(2), stage)
    assert not stage_done(spark, stage, first)


def test_wide_table_keeps_features_that_differ_in_case(spark, tmp_path):
    from cohortlab.operators.assemble import wide

    names = ["unit_ICU", "unit_Icu", "unit_icu", "age"]
    df = spark.createDataFrame([(1, 2, f, float(i)) for i, f in enumerate(names)], "encounter long, person_id long, feature string, value double")
    wide(df, names).write.parquet(str(tmp_path / "wide"))
    row = spark.read.parquet(str(tmp_path / "wide")).first().asDict()
    assert row == {"encounter": 1, "person_id": 2, "unit_ICU": 0.0, "unit_Icu__2": 1.0, "unit_icu__3": 2.0, "age": 3.0}
