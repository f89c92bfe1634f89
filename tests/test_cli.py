"""The command-line runner lists every job and runs one end to end."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runs_a_job(sf_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "paths")
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run(
        [sys.executable, "-m", "tessera", "path_parts", sf_tiny, out, "--master", "local[2]"],
        env=env,
        cwd=ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))
