"""The command-line runner writes a job's result."""

import os
import subprocess
import sys


def test_cli_runs_a_job(small_dir, scratch):
    out = os.path.join(scratch, "bits")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run([sys.executable, "-m", "dimforge", "host_activity_bits", small_dir, out,
                           "day=2023-01-20"], cwd=repo, env=env, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr.decode()[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))
