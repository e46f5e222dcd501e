"""Tests that a broadcast model works in a process that cannot import the package."""

import subprocess
import sys

import pyarrow as pa

from stockwright.llm.decontamination import ContaminationScanner
from stockwright.llm.shipping import broadcast_model

WORKER_SCRIPT = """
import pickle, sys
sys.modules["stockwright"] = None
with open(sys.argv[1], "rb") as shipped:
    print(pickle.load(shipped).scan([b"x a b"]))
"""


def test_broadcast_model_runs_without_package_installed(spark):
    broadcast = broadcast_model(
        spark, ContaminationScanner(pa.array(["q"]), pa.array(["a b"]), 2)
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT, broadcast._path], text=True
    )
    assert stdout.strip() == "[(3, [(1, 3, 2, 5, ['q'])])]"
