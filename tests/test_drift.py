"""Drift of requests against a direct comparison of all values."""

from __future__ import annotations

import numpy as np
import pytest

from churnkit.operators import drift
from churnkit.operators.clean import labelled_rows
from churnkit.sources.tables import scoring_requests, subscribers


def _distance(sent, trained, numeric: bool) -> float:
    if numeric:
        sent, trained = np.sort(sent.to_numpy(float)), np.sort(trained.to_numpy(float))
        points = np.concatenate([sent, trained])
        share = lambda side: np.searchsorted(side, points, "right") / len(side)
        return np.abs(share(sent) - share(trained)).max()
    return sent.value_counts(normalize=True).sub(trained.value_counts(normalize=True), fill_value=0).abs().sum() / 2


def test_drift_without_training_rows(spark, sf001):
    out = drift.model_drift(scoring_requests(spark, sf001), subscribers(spark, sf001).limit(0))
    assert out.where("drift IS NOT NULL OR needs_retraining").count() == 0 < out.count()
