"""Jobs run in a local session that has no checkpoint folder set."""

import os
import subprocess
import sys

SCRIPT = """
from casetrace.operators.keys import assign_keys
from casetrace.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("keys", sorted(r.k for r in assign_keys(spark.range(5), "k").collect()))
"""


def test_keys_without_a_checkpoint_folder(tmp_path):
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(filter(None, sys.path))}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert "keys [1, 2, 3, 4, 5]" in done.stdout, done.stderr[-2000:]
