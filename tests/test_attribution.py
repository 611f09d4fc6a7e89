"""Tests for the per-batch Shapley value computation in the attribution UDF."""

from unittest import mock

import numpy
import pyarrow
import pytest

from lendmill.ml import attribution


@pytest.fixture
def explain(monkeypatch):
    """Return a helper that runs the Shapley value UDF in-process."""
    monkeypatch.setattr(
        attribution.F, "arrow_udf", lambda _: lambda func: lambda _: func
    )
    return lambda leaves, rows: next(
        attribution._shapley_values(leaves, len(rows[0]))([pyarrow.array(rows)])
    ).tolist()


def test_split_condition_shared_by_leaves_is_evaluated_once(explain):
    leaves = [(1.0, ((0, [1.0, 3.0], True, 0.25),))] * 40
    with mock.patch.object(numpy, "isin", wraps=numpy.isin) as isin_spy:
        assert explain(leaves, [[1.0], [2.0]]) == [[30.0], [-10.0]]
    assert isin_spy.call_count == 1


@pytest.mark.parametrize("features", [8, 9, 10])
def test_features_on_deep_symmetric_path_get_equal_attribution(explain, features):
    leaf = (1.0, tuple((feature, 0.5, True, 0.5) for feature in range(features)))
    assert explain([leaf], [[0.0] * features]) == [
        pytest.approx([(1 - 0.5**features) / features] * features)
    ]
