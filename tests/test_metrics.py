import pytest

from sentiloom.operators import metrics


def _preds(spark, rows):
    return spark.createDataFrame(
        [(1, i, lab, pred, score) for i, (lab, pred, score) in enumerate(rows)],
        "model_id int, id long, label int, prediction double, raw_score double",
    )


def test_report_on_the_fixture(spark):
    rows = [(1, 1.0, 0.9)] * 4 + [(1, 0.0, 0.2)] * 2 + [(0, 1.0, 0.8)] + [(0, 0.0, 0.1)] * 3
    r = metrics.quality_report(_preds(spark, rows)).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (4, 2, 1, 3)
    assert r.accuracy == pytest.approx(0.7)
    assert r.precision == pytest.approx(0.8)
    assert r.recall == pytest.approx(4 / 6)
    assert r.f1 == pytest.approx(8 / 11)
    assert r.auc_hard == pytest.approx((4 / 6 + 3 / 4) / 2)


def test_score_auc_counts_ties_half(spark):
    rows = [(1, 1.0, 0.9), (1, 1.0, 0.5), (0, 1.0, 0.5), (0, 0.0, 0.1)]
    r = metrics.auc_exact(_preds(spark, rows)).first()
    assert (r.n_pos, r.n_neg) == (2, 2)
    assert r.auc == pytest.approx(0.875)


def test_auc_matches_brute_force_over_pairs(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.randint(0, 1), 1.0, round(rng.gauss(0, 1), 1)) for _ in range(400)]
    pos = [s for lab, _, s in rows if lab == 1]
    neg = [s for lab, _, s in rows if lab == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = metrics.auc_exact(_preds(spark, rows)).first().auc
    assert got == pytest.approx(wins / (len(pos) * len(neg)))
    binned = metrics.auc_binned(_preds(spark, rows), n_bins=10).first().auc_binned
    assert abs(binned - got) < 0.05
    # The trapezoid under the ROC points is the same area.
    pts = sorted(
        (r.fpr, r.tpr) for r in metrics.roc_curve(_preds(spark, rows)).collect()
    )
    area, last = 0.0, (0.0, 0.0)
    for fpr, tpr in pts:
        area += (fpr - last[0]) * (tpr + last[1]) / 2
        last = (fpr, tpr)
    assert area == pytest.approx(got)


def test_undefined_ratios_are_null(spark):
    only_neg = [(0, 0.0, 0.1), (0, 0.0, 0.2)]
    r = metrics.quality_report(_preds(spark, only_neg)).first()
    assert r.precision is None and r.recall is None and r.f1 is None
    assert r.auc_hard is None and r.auc is None
    assert r.accuracy == 1.0
    no_tp = [(1, 0.0, 0.1), (0, 0.0, 0.2)]
    assert metrics.quality_report(_preds(spark, no_tp)).first().f1 == 0.0


def test_null_labels_match_nothing(spark):
    df = _preds(spark, [(None, 1.0, 0.3), (1, 1.0, 0.3)])
    out = {r.id: (r.outcome, r.correct) for r in metrics.prediction_outcomes(df).collect()}
    assert out == {0: (None, None), 1: ("tp", True)}
    c = metrics.confusion_counts(df).first()
    assert (c.n, c.n_unlabelled) == (1, 1)
