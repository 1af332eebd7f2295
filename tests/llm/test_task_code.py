"""Tests that task code can be unpickled on executors without furlong installed."""

import subprocess
import sys

from pyspark import cloudpickle

from furlong.llm import bpe, decontamination, paragraph_dedup


def test_task_code_is_pickled_by_value(tmp_path):
    task_code = (
        bpe.Vocabulary,
        decontamination._search_shard,
        paragraph_dedup._propose_candidate_ranges,
    )
    script = "import pickle, sys; sys.modules['furlong'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(task_code), cwd=tmp_path, check=True
    )
