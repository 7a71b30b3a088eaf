"""Campaign features, metrics and models on a small made-up table with a planted signal."""

from __future__ import annotations

import random

import pytest

from pressoir.operators import features
from pressoir.plans import campaigns

WORDS = ["alpha", "beta", "gamma", "delta", "omega", "the", "and", "été", "noël", "x1", "y_2"]


def _rows(n=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        win = rnd.random() < 0.45
        words = [rnd.choice(WORDS) for _ in range(rnd.randint(0, 12))] + (["winner"] if win else [])
        text = " ".join(words)
        if i % 50 == 0:
            text = text.upper()
        rows.append((i, f"p{i}", text if i % 97 else None, rnd.choice(["US", "US", "GB", "us", None]),
                     rnd.choice(["USD", "GBP"]), 1 + i % 60, float(i % 500), 1000.0 if win else 9000.0,
                     int(win)))
    rows.append(rows[3])                       # an identical copy
    rows.append((9999, "bad", "text", "US", "USD", 5, 1.0, 10.0, 2))   # label out of range
    return rows


SCHEMA = ("project_id long, name string, text string, country2 string, currency2 string, "
          "days_campaign int, hours_prepa double, goal double, final_status int")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("campaigns"))
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{folder}/campaigns.parquet")
    return folder


def test_training_rows_and_quarantine(spark, base, tmp_path):
    rows = campaigns.load_training_set(spark, base, quarantine=str(tmp_path / "q")).collect()
    assert len(rows) == 400 - 5 and len({r["project_id"] for r in rows}) == len(rows)
    rejected = spark.read.parquet(str(tmp_path / "q")).collect()
    assert sorted(r["reject_reason"] for r in rejected) == ["bad_label"] + ["missing_text"] * 5


def test_category_index_and_one_hot(spark, base):
    idx = {(r["column_name"], r["value"]): r["index"] for r in campaigns.index_categories(spark, base).collect()}
    assert idx[("country2", "US")] == 0 and ("country2", None) not in idx and ("country2", "us") in idx
    slots = campaigns.one_hot_categories(spark, base).collect()
    k = sum(1 for c, _ in idx if c == "currency2")
    assert all(r["slot"] is None or r["slot"] < k - 1 for r in slots if r["column_name"] == "currency2")


def test_split_is_stable_and_near_ninety_percent(spark, base):
    a = {r["project_id"]: r["part"] for r in campaigns.split_train_test(spark, base).collect()}
    b = {r["project_id"]: r["part"] for r in campaigns.split_train_test(spark, base).collect()}
    assert a == b
    assert 0.8 < sum(p == "train" for p in a.values()) / len(a) < 0.97


def test_assembled_features_read_the_table_once(spark, base):
    rows = campaigns.assemble_features(spark, base, min_df=5)
    assert f"{base}/campaigns.parquet" not in rows._jdf.queryExecution().toString()
    by_kind = {r["project_id"] for r in rows.where("feature = 'goal'").collect()}
    assert by_kind == {r["project_id"] for r in campaigns.training_rows(spark, base).where("country2 is not null").collect()}


def test_terms_and_thresholds(spark, base):
    usable = campaigns.training_rows(spark, base).collect()
    found = {r["term"]: r for r in campaigns.success_by_term(spark, base, min_df=5).collect()}
    win = [r for r in usable if "winner" in r["text"].lower().split()]
    overall = sum(r["final_status"] for r in usable) / len(usable)
    assert (found["winner"]["campaigns"], found["winner"]["funded"]) == (len(win), len(win)) and "the" not in found
    assert abs(found["winner"]["lift"] - 1 / overall) < 1e-12
    scored = spark.createDataFrame([(1, 0.9), (1, 0.3), (0, 0.31), (0, 0.01)], "final_status int, probability double")
    report = {r["threshold"]: tuple(r)[1:] for r in campaigns.threshold_report_of(scored).collect()}
    assert len(report) == 19 and report[0.3] == (1, 1, 1, 1, 0.5) and report[0.05][:4] == (2, 1, 0, 1)
    assert campaigns.threshold_report_of(scored.limit(0)).where("f1 is null and true_positives = 0").count() == 19


def test_training_and_scoring_find_copies_in_the_table_once(spark, base):
    for part in campaigns._parts(spark, base):
        plan = part._jdf.queryExecution().toString()
        assert f"{base}/campaigns.parquet" not in plan and "Aggregate" not in plan
