"""Written steps leave no shuffle files behind, and past steps of a component search are gone."""

from __future__ import annotations

import os
import time

from cakeledger.llm.storage import stored
from cakeledger.operators.components import connected_components
from cakeledger.session import checkpoint_root


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (blocks.apply(i).getName() for i in range(blocks.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_a_written_step_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    written = stored(spark.range(1000).repartition(3, "id"), "steps-test")
    deadline = time.time() + 20  # Spark removes them in the background
    while (left := {n for n in shuffle_files(spark) - before if n.endswith(".data")}) and time.time() < deadline:
        time.sleep(0.2)
    assert not left
    assert written.count() == 1000


def test_component_search_keeps_only_its_last_step(spark):
    folder = f"{checkpoint_root(spark)}/components"
    before = set(os.listdir(folder.removeprefix("file:"))) if os.path.isdir(folder.removeprefix("file:")) else set()
    chain = spark.range(40).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(chain).collect()} == {0}
    assert len(set(os.listdir(folder.removeprefix("file:"))) - before) == 1
