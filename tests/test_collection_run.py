"""A stopped collection goes on after its last saved batch and remembers what failed."""

from __future__ import annotations

import tempfile

from matchlens.plans.collection_jobs import collection_resume_worklist
from matchlens.plans.collection_run import CollectionRun
from tests.support import data_dir


def test_a_run_resumes_after_the_last_saved_batch(spark):
    tables = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("match_ids", "match_batches", "request_failures"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = f"{folder}/request_failures.parquet"
    CollectionRun(spark, f"{folder}/run", log).start(folder)

    run = CollectionRun(spark, f"{folder}/run", log)
    todo = {r.position: r.match_id for r in run.remaining().collect()}
    assert sorted(todo) == list(range(1, len(todo) + 1)) and len(todo) > 3
    # Made-up failures: one for good, one worth another try.
    run.save_batch(2, [("match_data", todo[1], "HTTPError 404"), ("match_data", todo[2], "ReadTimeout")], "15.6")
    run.save_batch(3, [], "15.6")

    resumed = CollectionRun(spark, f"{folder}/run", log).remaining()
    assert {r.position for r in resumed.collect()} == set(todo) - {1, 2, 3}
    later = {r.match_id: r.reason for r in collection_resume_worklist(spark, folder).collect()}
    assert todo[1] not in later and later[todo[2]] == "retry"
