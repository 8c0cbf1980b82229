"""Disk that the steps of a long job leave in use."""

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from spendmap.llm.quality import quality_rules
from spendmap.llm.storage import SHUFFLE_CLEANUP, shuffles_released


def shuffle_files(spark):
    roots = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {f for root in roots.split(",") for f in glob.glob(f"{root}/blockmgr-*/*/shuffle_*.data")}


def test_quality_rules_leave_no_shuffle_files_of_finished_steps(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(80)), lambda i: F.concat(F.lit("w"), i * F.col("id") % 97))
    text = F.concat_ws(" ", words)  # made up for this test
    docs = spark.range(200).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"))
    before = shuffle_files(spark)
    judged = quality_rules(docs)
    for _ in range(50):  # Spark deletes them in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert judged.count() == 200


def test_the_session_keeps_its_own_setting(spark):
    with shuffles_released(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP, None) in (None, "false")
