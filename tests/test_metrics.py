"""Metric operators against plain-Python tallies on rows built here."""

import math
import random

import pytest

from labelwork.operators import metrics as M


def brute(rows):
    classes = sorted({t for t, _ in rows} | {p for _, p in rows})
    n = len(rows)
    out = {}
    for c in classes:
        tp = sum(1 for t, p in rows if t == c and p == c)
        sup = sum(1 for t, _ in rows if t == c)
        pred = sum(1 for _, p in rows if p == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out[c] = (prec, rec, f1, sup, tp)
    w = lambda k: sum(v[k] * v[3] for v in out.values()) / n
    fn_total = sum(v[3] - v[4] for v in out.values())
    pooled_p = sum(v[3] * (v[4] / (v[4] + fn_total - (v[3] - v[4])) if v[4] + fn_total - (v[3] - v[4]) else 0.0)
                   for v in out.values()) / n
    return out, (w(0), w(1), w(2)), pooled_p


@pytest.fixture(scope="module")
def preds(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(3):
        for i in range(200):
            t = rnd.choice([0, 1, 2, 3])
            p = t if rnd.random() < 0.6 else rnd.choice([0, 1, 2, 4])  # class 4 only predicted
            rows.append((g, "valid", 0, i // 32, i, t, p))
    return rows, spark.createDataFrame(rows, "run_id long, split string, epoch int, batch_id int, example_id long, "
                                             "true_label int, pred_label int")


def test_weighted_and_report(spark, preds):
    rows, df = preds
    got = {r["run_id"]: r for r in M.weighted_metrics(df, ["run_id"]).collect()}
    report = M.classification_report(df, ["run_id"]).collect()
    pooled = {r["run_id"]: r for r in M.pooled_error_metrics(df, ["run_id"]).collect()}
    for g in range(3):
        pairs = [(r[5], r[6]) for r in rows if r[0] == g]
        per, (p, r, f), pp = brute(pairs)
        assert math.isclose(got[g]["precision"], p) and math.isclose(got[g]["recall"], r)
        assert math.isclose(got[g]["f1"], f)
        assert math.isclose(got[g]["recall"], sum(a == b for a, b in pairs) / len(pairs))
        mine = {x["class_name"]: x for x in report if x["run_id"] == g}
        assert mine["4"]["support"] == 0 and mine["4"]["recall"] == 0.0
        assert math.isclose(mine["macro avg"]["precision"], sum(v[0] for v in per.values()) / len(per))
        assert mine["weighted avg"]["support"] == len(pairs)
        assert math.isclose(pooled[g]["precision"], pp)


def test_binary_no_positives(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "true_label int, pred_label int")
    r = M.binary_metrics(df).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 0, 1, 0)
    assert r["precision"] is None and r["recall"] == 0.0 and r["f1"] is None


def test_cross_entropy_edges(spark):
    rows = [(0, [1000.0, -1000.0], 0), (0, [0.0, 0.0], 1), (0, [], 0), (0, None, 0), (0, [float("nan"), 1.0], 0),
            (0, [1.0, 2.0], 5)]
    df = spark.createDataFrame(rows, "g int, logits array<double>, true_label int")
    r = M.cross_entropy_loss(df, ["g"]).first()
    assert r["n_used"] == 2 and r["n_skipped"] == 4
    assert math.isclose(r["loss"], (0.0 + math.log(2)) / 2, abs_tol=1e-12)


def test_batch_rollup_equals_rows(spark, preds):
    rows, df = preds
    logits = [(r[0], r[3], [float(r[6] == k) * 2 for k in range(5)], r[5], r[6]) for r in rows]
    ldf = spark.createDataFrame(logits, "run_id long, batch_id int, logits array<double>, true_label int, "
                                        "pred_label int")
    rolled = {r["run_id"]: r for r in M.rollup_batch_metrics(M.batch_metrics(ldf, ["run_id"]), ["run_id"]).collect()}
    direct = {r["run_id"]: r for r in M.cross_entropy_loss(ldf, ["run_id"]).collect()}
    for g in range(3):
        assert math.isclose(rolled[g]["loss"], direct[g]["loss"])


def _ce(logits, label):
    if logits is None or not logits or any(math.isnan(x) for x in logits) or not 0 <= label < len(logits):
        return None
    m = max(logits)
    return m + math.log(sum(math.exp(x - m) for x in logits)) - logits[label]


def test_evaluation_summary_against_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    # group 0: three classes, class 2 never predicted; a NaN logit and a null logit row
    for i in range(150):
        t = rnd.choice([0, 1, 2])
        p = t if (t != 2 and rnd.random() < 0.7) else rnd.choice([0, 1])
        logits = [rnd.uniform(-3, 3) for _ in range(3)]
        rows.append((0, "valid", i, t, p, logits))
    rows.append((0, "valid", 900, 1, 1, [0.5, float("nan"), 0.1]))
    rows.append((0, "valid", 901, 0, 1, None))
    # group 1: two classes with large logits and a label outside the logits
    for i in range(80):
        t = rnd.choice([0, 1])
        p = t if rnd.random() < 0.8 else 1 - t
        rows.append((1, "test", i, t, p, [rnd.uniform(-1000, 1000), rnd.uniform(-1000, 1000)]))
    rows.append((1, "test", 500, 3, 0, [1.0, 2.0]))
    # group 2: no row is or predicts the positive class 1
    for i in range(20):
        rows.append((2, "test", i, 0 if i % 3 else 2, 0, [0.0, 0.0, 0.0]))
    df = spark.createDataFrame(rows, "run_id long, split string, example_id long, true_label int, pred_label int, "
                                     "logits array<double>")
    got = {(r["run_id"], r["split"]): r for r in M.evaluation_summary(df, ["run_id", "split"]).collect()}
    assert len(got) == 3
    for key in got:
        group = [r for r in rows if (r[0], r[1]) == key]
        pairs = [(r[3], r[4]) for r in group]
        _, (wp, wr, wf), _ = brute(pairs)
        r = got[key]
        assert r["n_rows"] == len(group) and r["n_correct"] == sum(t == p for t, p in pairs)
        assert math.isclose(r["accuracy"], r["n_correct"] / len(group))
        assert math.isclose(r["precision"], wp) and math.isclose(r["recall"], wr) and math.isclose(r["f1"], wf)
        losses = [c for c in (_ce(r_[5], r_[3]) for r_ in group) if c is not None]
        assert math.isclose(r["loss"], sum(losses) / len(losses), rel_tol=1e-9)
        tp = sum(t == 1 and p == 1 for t, p in pairs)
        fp = sum(t != 1 and p == 1 for t, p in pairs)
        fn = sum(t == 1 and p != 1 for t, p in pairs)
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn)
        if tp + fp:
            assert math.isclose(r["b_precision"], tp / (tp + fp))
        else:
            assert r["b_precision"] is None
        if tp + fn:
            assert math.isclose(r["b_recall"], tp / (tp + fn))
        else:
            assert r["b_recall"] is None
