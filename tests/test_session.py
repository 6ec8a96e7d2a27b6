"""Sessions without a work folder of their own."""

import os
import subprocess
import sys

JOB = """
import os
from stockflow.session import StagedTables, build_session, run_folder
spark = build_session("local[2]")
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert StagedTables(spark, "trial").write(spark.range(5)).count() == 5
folder = run_folder(spark)
assert os.listdir(folder.removeprefix("file:"))
print("FOLDER", folder)
"""


def test_jobs_stage_data_without_any_settings_and_clean_up(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", JOB], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    folder = run.stdout.split("FOLDER ")[1].strip().removeprefix("file:")
    assert not os.path.exists(folder)
