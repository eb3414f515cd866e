"""Current customer scores from the stream against the whole table at once."""

from __future__ import annotations

import os
import tempfile
from pyspark.sql import functions as F
from churnkit.plans import streaming
from churnkit.sources.tables import scoring_requests
from churnkit.streaming.latest_scores import _folders


def test_small_batch_leaves_other_buckets_alone(spark, odd_dir):
    folder, out = tempfile.mkdtemp(prefix="churnkit-test-"), tempfile.mkdtemp(prefix="churnkit-test-")
    requests = scoring_requests(spark, odd_dir).where("customer_ref IS NOT NULL")
    for name in ("scorer_bundles", "scorer_terms"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    table = os.path.join(folder, "scoring_requests.parquet")
    requests.coalesce(1).write.parquet(table)
    first = streaming.latest_customer_scores(spark, folder, out_dir=out)
    before, scores = _folders(spark, out), first.collect()
    assert sum(map(bool, before.values())) > 10

    # The newest request of one customer, sent again a year later (made up for the test).
    one = first.where("sent_at IS NOT NULL").orderBy("customer_ref").first()
    again = requests.where(F.col("request_id") == one.request_id).where(F.col("customer_ref") == one.customer_ref).limit(1) \
        .withColumn("sent_at", F.col("sent_at") + F.expr("INTERVAL 1 YEAR"))
    again.coalesce(1).write.mode("append").parquet(table)
    got = streaming.latest_customer_scores(spark, folder, out_dir=out)
    after = _folders(spark, out)
    assert sum(before[b] != after[b] for b in before) == 1
    assert len(set(map(tuple, got.collect())) - set(map(tuple, scores))) == 1 and got.count() == len(scores)
