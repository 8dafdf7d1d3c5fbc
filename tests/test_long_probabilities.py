"""Reading long probability exports: header case, numeric coercion, missing columns."""

import tempfile

import pytest

from speechlink.operators.gates import GateError
from speechlink.sources.long_probabilities import read_long_probabilities


def test_header_case_coercion_and_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # a small hand-made export: odd header case, a non-numeric id, a blank probability, '12.0' ids
    with open(f"{folder}/export.csv", "w") as f:
        f.write(" id ,TOPIC ID,Extra,probability SCORE\n12.0,3,x,0.25\nabc,1,y,0.5\n13,2,z,\n14,NaN,w,0.1\n")
    assert sorted(tuple(r) for r in read_long_probabilities(spark, folder).collect()) == [(None, "12", 3, 0.25)]
    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{bad}/export.csv", "w") as f:
        f.write("id,topic,probability\n1,2,0.5\n")
    with pytest.raises(GateError):
        read_long_probabilities(spark, bad)
