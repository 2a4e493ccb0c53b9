"""Run plans in a separate Spark application whose Python workers cannot import the package."""

import json
import os
import subprocess
import sys
from collections.abc import Callable, Iterable
from pathlib import Path

_DRIVER_SCRIPT = """
import json, pathlib, pkgutil, sys

root, data_dir, *plans = sys.argv[1:]
sys.path.insert(0, root)
from roomtide.session import build_session, local_settings

spark = build_session("roomtide-elsewhere", local_settings(cores=4))
rows = {plan: len(pkgutil.resolve_name(plan)(spark, data_dir).collect()) for plan in plans}
pathlib.Path("rows.json").write_text(json.dumps(rows))
"""


def count_rows_in_subprocess(
    plans: Iterable[Callable], data_dir: Path, work_dir: Path
) -> dict[str, int]:
    """Run the plans in a subprocess from the empty ``work_dir`` and return their row counts."""
    # This stub shadows the package on the workers, even if the package is installed.
    (work_dir / "roomtide.py").write_text(
        "raise ImportError('not installed on the executors')"
    )
    plan_names = [f"{plan.__module__}:{plan.__name__}" for plan in plans]
    repo_root = Path(__file__).resolve().parents[1]
    result = subprocess.run(
        [
            sys.executable,
            "-c",
            _DRIVER_SCRIPT,
            repo_root,
            data_dir.resolve(),
            *plan_names,
        ],
        cwd=work_dir,
        env=os.environ | {"PYTHONPATH": str(work_dir)},
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-4000:]
    return json.loads((work_dir / "rows.json").read_text())
