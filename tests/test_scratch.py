"""Tests for scratch directory cleanup on application exit."""

import os
import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
from wayfold.scratch import materialize, shared_folder
from wayfold.session import build_session

spark = build_session("local[1]", {"spark.ui.enabled": "false"})
print(shared_folder(spark), materialize(spark.range(3)).count())
"""


def test_local_session_removes_only_its_own_temp_dir(tmp_path):
    other_run_dir = tmp_path / "wayfold-of-another-run"
    other_run_dir.mkdir()
    isolated_env = os.environ | {
        "SPARK_CONF_DIR": str(tmp_path),
        "TMPDIR": str(tmp_path),
    }
    command = [sys.executable, "-c", APPLICATION_SCRIPT]
    repo_root = Path(__file__).parents[1]
    scratch_dir, row_count = subprocess.check_output(
        command, cwd=repo_root, env=isolated_env, text=True, timeout=120
    ).split()[-2:]
    assert Path(scratch_dir).parent == tmp_path and row_count == "3"
    assert list(tmp_path.glob("wayfold-*")) == [other_run_dir]
