"""Executors run the package's Python task code without having the package installed."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from sheetlake.session import build_session
from sheetlake.operators import csvfiles, matching
spark = build_session("executor-check", master="local[2]")
files = spark.createDataFrame([("processed/a.csv", "S.No,Names\\n1,Ann\\n")], "path string, content string")
rows = sorted(tuple(r) for r in csvfiles.read_csv_files(files).collect())
texts = spark.createDataFrame([("aws, docker",)], "text string")
names = spark.createDataFrame([("aws",), ("gcp",)], "name string")
found = [r.name for r in matching.names_found_in_texts(texts, names).collect()]
print(rows, found)
spark.stop()
"""


def test_python_tasks_run_where_the_package_is_not_on_the_path():
    scratch = tempfile.mkdtemp(prefix="sheetlake-exec-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=scratch,
                            env=env, capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "[('processed/a.csv', 1, 'names', 'Ann'), ('processed/a.csv', 1, 's_no', '1')]" \
        in result.stdout
    assert "['aws']" in result.stdout
