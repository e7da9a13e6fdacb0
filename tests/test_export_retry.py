"""A task of the Arrow export that fails midway and is retried leaves exactly
one complete file for its partition and no temporary file."""

import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = r'''
import json, os, sys, tempfile
import pandas as pd
from pyspark.sql import SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from paddock.sinks import export_arrow

out, marker = sys.argv[1], sys.argv[2]
spark = (SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false")
         .config("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setLogLevel("OFF")
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retry-ck-"))

@pandas_udf("long")
def fail_first_attempt(ids: pd.Series) -> pd.Series:
    from pyspark import TaskContext
    ctx = TaskContext.get()
    # Made-up failure: the first attempt of partition 1 dies after some batches.
    if ctx.partitionId() == 1 and ctx.attemptNumber() == 0 and ids.max() >= 1400:
        open(marker, "w").close()
        raise RuntimeError("simulated executor loss")
    return ids * 2

df = spark.range(0, 3000, 1, 3).withColumn("v", fail_first_attempt("id"))
manifest = [r.asDict() for r in export_arrow(df, out).collect()]
print(json.dumps(manifest))
'''


def test_retried_export_task_leaves_one_complete_file():
    import pyarrow as pa
    import pyarrow.ipc

    out = tempfile.mkdtemp(prefix="paddock-retry-")
    script = Path(tempfile.mkdtemp(prefix="paddock-retry-script-")) / "run.py"
    script.write_text(SCRIPT)
    marker = str(script.parent / "failed-once")
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run([sys.executable, str(script), out, marker], capture_output=True, text=True, env=env, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert os.path.exists(marker), "the first attempt should have failed"
    manifest = json.loads(done.stdout.strip().splitlines()[-1])
    assert len(manifest) == 3 and sum(m["rows"] for m in manifest) == 3000
    assert sorted(os.listdir(out)) == sorted(os.path.basename(m["path"]) for m in manifest)
    ids = []
    for m in manifest:
        with pa.memory_map(m["path"].replace("file:", "", 1)) as source:
            table = pa.ipc.open_file(source).read_all()
        ids += table.column("id").to_pylist()
        assert table.column("v").to_pylist() == [2 * i for i in table.column("id").to_pylist()]
    assert sorted(ids) == list(range(3000))
