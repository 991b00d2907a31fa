"""What must hold from one session to the next, tried in processes of their own."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

RUN = """
import sys
sys.path.insert(0, sys.argv[1])
from notecast.plans import model_jobs, storage_jobs, streaming_jobs
from notecast.session import build_session, checkpoint_root
spark = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": sys.argv[3]})
spark.range(2).mapInPandas(lambda frames: (__import__("notecast.schemas") and f for f in frames), "id long").count()
data = sys.argv[2]
gaps = streaming_jobs.streaming_gap_update(spark, data).count()
models = model_jobs.store_gap_models(spark, data).count()
points = storage_jobs.export_timeline_points(spark, data).count()
notes = storage_jobs.write_notes_table(spark, data).count()
view = storage_jobs.create_gap_view(spark, data).count()
print("FOUND", checkpoint_root(spark), gaps, models, points, notes, view)
"""


def test_state_is_found_and_replaced_by_the_next_session(sf001, scratch_dir):
    """Run from another folder, so that workers get the package only from the session."""
    folder = os.path.join(os.path.dirname(sf001), "sf0.001")
    said = [subprocess.run([sys.executable, "-c", RUN, ROOT, folder, f"{scratch_dir}/state"], cwd=scratch_dir,
                           capture_output=True, text=True, timeout=300) for _ in range(2)]
    found = [[line for line in run.stdout.splitlines() if line.startswith("FOUND")] for run in said]
    assert found[0] and found[0] == found[1], said[1].stderr[-3000:]
