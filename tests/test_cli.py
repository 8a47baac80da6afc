"""The command line runs a named query end to end in its own process."""

import glob
import os
import subprocess
import sys

from tagloom import session
from tagloom.plans import catalog


def test_list_and_query(data_dir, scratch):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    listed = subprocess.run([sys.executable, "-m", "tagloom", "list"], capture_output=True, text=True, env=env,
                            cwd=scratch, timeout=120)
    assert "related_tags_fixed_model" in listed.stdout.split()
    out = f"{scratch}/tag_dictionary"
    run = subprocess.run(
        [sys.executable, "-m", "tagloom", "query", "tag_dictionary", "--tables", f"{data_dir}/odd", "--out", out],
        capture_output=True, text=True, env=env, cwd=scratch, timeout=300,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    import pyarrow.parquet as pq

    assert pq.read_table(out).num_rows > 0


def test_finished_work_leaves_only_its_outputs(spark, data_dir, scratch):
    kept = spark.range(3).checkpoint()
    left = lambda: sorted(glob.glob(f"{work_dir(spark)}/tagloom/*") + glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/*"))
    work_dir = lambda spark: session.work_dir(spark).removeprefix("file:")
    before = left()
    with session.released_work(spark):
        # Uses checkpoints and a work folder of its own.
        catalog.nightly_model_refresh(spark, f"{data_dir}/odd").write.parquet(f"{scratch}/related")
        assert len(left()) > len(before)
    assert left() == before and kept.count() == 3
    assert spark.read.parquet(f"{scratch}/related").count() > 0
