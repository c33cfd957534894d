"""Checkpoints, early stopping and selection on histories built here."""

from labelwork.operators import selection as S


def _history(spark, runs):
    rows = [(run, "validation", e, 1.0 - a, a, a, a, a) for run, accs in runs.items() for e, a in enumerate(accs)]
    return spark.createDataFrame(rows, "run_id long, split string, epoch int, loss double, accuracy double, "
                                       "f1 double, precision double, recall double")


def test_flat_and_declining_runs(spark):
    h = _history(spark, {1: [0.5] * 14, 2: [0.9, 0.8, 0.7, 0.6], 3: [0.86, 0.9, 0.9, 0.88, 0.95, 0.95]})
    stops = {r["run_id"]: r["stop_epoch"] for r in S.early_stop_on_accuracy(h).collect()}
    assert stops == {1: 10, 2: None, 3: None}
    flags = sorted((r["run_id"], r["epoch"]) for r in S.checkpoint_epochs(h, 0.85).collect())
    assert flags == [(2, 0), (3, 0), (3, 1), (3, 4)]
    best = {r["run_id"]: (r["best_epoch"], r["fallback"]) for r in S.best_checkpoint(h, 0.85).collect()}
    assert best == {1: (13, True), 2: (0, False), 3: (4, False)}
    loss = {r["run_id"]: (r["stop_epoch"], r["n_strikes"]) for r in S.early_stop_on_loss(h).collect()}
    assert loss[1] == (1, 13) and loss[2] == (1, 3) and loss[3] == (2, 3)


def test_restart_copies_merge(spark):
    rows = [(1, "valid", 0, None, 0.5, None, 0.4, 0.5), (1, "validation", 0, 0.7, 0.5, 0.45, 0.4, 0.5)]
    raw = spark.createDataFrame(rows, "run_id long, split string, epoch int, loss double, accuracy double, "
                                      "f1 double, precision double, recall double")
    out = S.normalize_history(raw).collect()
    assert len(out) == 1 and out[0]["split"] == "validation" and out[0]["loss"] == 0.7 and out[0]["f1"] == 0.45


def test_history_gaps_on_built_logs(spark):
    cols = "run_id long, split string, epoch int, loss double, accuracy double, f1 double, precision double, recall double"
    rows = [
        # run 1 train: epochs 0, 1, 3 (2 missing); epoch 1 logged twice, the copy lacks loss (no conflict)
        (1, "train", 0, 1.0, 0.5, 0.5, 0.5, 0.5), (1, "train", 1, 0.9, 0.6, 0.6, 0.6, 0.6),
        (1, "train", 1, None, 0.6, 0.6, 0.6, 0.6), (1, "train", 3, 0.7, 0.7, 0.7, 0.7, 0.7),
        # run 1 validation under both names: epochs 1 and 2 only (0 missing); epoch 2 copies disagree
        (1, "valid", 1, 0.8, 0.6, 0.6, 0.6, 0.6), (1, "validation", 2, 0.7, 0.65, 0.6, 0.6, 0.6),
        (1, "valid", 2, 0.7, 0.66, 0.6, 0.6, 0.6),
        # run 2 test: one epoch, complete
        (2, "test", 0, 0.5, 0.8, 0.8, 0.8, 0.8),
    ]
    got = {(r["run_id"], r["split"]): r.asDict() for r in S.history_gaps(spark.createDataFrame(rows, cols)).collect()}
    assert got[(1, "train")] == {"run_id": 1, "split": "train", "n_rows": 4, "n_epochs": 3, "last_epoch": 3,
                                 "missing_epochs": 1, "first_missing_epoch": 2, "repeated_epochs": 1,
                                 "conflicting_epochs": 0}
    assert got[(1, "validation")] == {"run_id": 1, "split": "validation", "n_rows": 3, "n_epochs": 2,
                                      "last_epoch": 2, "missing_epochs": 1, "first_missing_epoch": 0,
                                      "repeated_epochs": 1, "conflicting_epochs": 1}
    assert got[(2, "test")]["missing_epochs"] == 0 and got[(2, "test")]["first_missing_epoch"] is None
    assert len(got) == 3


def test_best_trials_and_select_model_brute_force(spark):
    import random
    rnd = random.Random(5)
    # one crowded study, one small study, one study whose close runs are all untested
    runs, scores = [], []
    for rid in range(1, 301):
        study = "big" if rid <= 250 else ("small" if rid <= 280 else "untested")
        runs.append((rid, study, "arch", 0.01))
        valid = round(rnd.choice([0.5, 0.6, 0.7, 0.8, 0.81, 0.8]), 2)
        test = None if study == "untested" or rnd.random() < 0.3 else round(rnd.random(), 3)
        scores.append((rid, valid, test))
    runs_df = spark.createDataFrame(runs, "run_id long, study string, arch string, learning_rate double")
    scores_df = spark.createDataFrame(scores, "run_id long, valid_accuracy double, test_accuracy double")
    study_of = {r[0]: r[1] for r in runs}
    for k in (1, 3):
        got = {(r["study"], r["rank"]): r["run_id"]
               for r in S.best_trials(scores_df, runs_df, k=k, buckets=4).collect()}
        for study in ("big", "small", "untested"):
            ranked = sorted((s for s in scores if study_of[s[0]] == study), key=lambda s: (-s[1], s[0]))
            assert [got[(study, i + 1)] for i in range(k)] == [s[0] for s in ranked[:k]]
    picked = {r["study"]: r for r in S.select_model(scores_df, runs_df, tolerance=0.02).collect()}
    for study in ("big", "small", "untested"):
        mine = [s for s in scores if study_of[s[0]] == study]
        best = max(s[1] for s in mine)
        close = [s for s in mine if s[1] >= best - 0.02]
        want = min(close, key=lambda s: (s[2] is None, -(s[2] if s[2] is not None else s[1]), s[0]))
        assert picked[study]["run_id"] == want[0] and picked[study]["n_close"] == len(close)
