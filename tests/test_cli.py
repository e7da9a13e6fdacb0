"""The command line runs a view over a data folder."""

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def test_view_command_prints_rows(data_root):
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, "-m", "paddock", "view", str(data_root / "sf0.001"), "static_events", "--years", "2024"],
        capture_output=True, text=True, env=env, timeout=600, cwd=str(REPO),
    )
    assert done.returncode == 0, done.stderr[-2000:]
    header = [line for line in done.stdout.splitlines() if line.startswith("|Place")]
    assert header and "CostScore" in header[0] and "year" not in header[0]
