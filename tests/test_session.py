"""A plain local session can run jobs that write."""

from __future__ import annotations

import os
import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from tessera.plans import counts
from tessera.session import checkpoint_root, lineage_cut
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print(spark.conf.get("spark.checkpoint.dir", None), counts.count_table_compaction(spark, sys.argv[1]).count() > 0)
print(lineage_cut(spark.range(5)).count(), checkpoint_root(spark) == checkpoint_root(spark))
"""


def test_jobs_write_without_a_checkpoint_folder(data_dir, tmp_path):
    # Settings of the surrounding installation must not name a folder either.
    (tmp_path / "spark-defaults.conf").write_text("")
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", JOB, os.path.join(data_dir, "sf0.001")], capture_output=True, text=True, cwd=top,
                         env=os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": top, "TMPDIR": str(tmp_path)})
    assert run.stdout.split() == ["None", "True", "5", "True"], run.stderr[-2000:]
