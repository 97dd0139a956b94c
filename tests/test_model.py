"""Test model input feature names and feature correlations."""

import math
import random
import re
import subprocess
import sys
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from eventfeat.plans import forecast
from eventfeat.plans.feature_tables import scoring_matrix, training_matrix
from tests.tables import parse_datetime


def rmse(pairs):
    return math.sqrt(fmean((predicted - label) ** 2 for predicted, label in pairs))


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.mark.filterwarnings("ignore:invalid value encountered in divide")
@pytest.mark.parametrize("tables", ["shop_dir", "example_dir"])
def test_correlations_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = forecast.model_input(spark, data_dir)
    names = [*df.schema["features"].metadata["names"], "label"]
    values = np.array([[*row.features, row.label] for row in df.collect()])
    corr_matrix = np.corrcoef(values.T)
    has_variance = np.ptp(values, axis=0) > 0
    expected = {
        (names[i], names[j]): (
            corr_matrix[i, j] if has_variance[i] and has_variance[j] else None
        )
        for i, j in zip(*np.triu_indices(len(names), 1))
    }
    actual = forecast.feature_correlations(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row.correlation for row in actual} == pytest.approx(
        expected, abs=1e-9
    )


def test_feature_name_metadata_matches_vector_order(spark, example_dir):
    df = forecast.model_input(spark, example_dir)
    names = df.schema["features"].metadata["names"]
    features = dict(zip(names, df.filter("uid = 1").first().features, strict=True))
    assert len(features) == 165 + 4 and not {"uid", "day", "label"} & set(features)
    assert [features[name] for name in ("week", "pid_2", "loan_3_sum")] == [
        44,
        0.25,
        3124,
    ]
