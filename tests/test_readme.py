"""Check that the README lists every job and that its examples run."""

import re
from pathlib import Path

from barflow.plans.catalogue import discover_jobs
from barflow.sources.store import Store
from barflow.sources.tables import read_ticks, stream_table

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_listed():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_examples_run(spark, tiny_dir, tmp_path):
    namespace = {
        "spark": spark,
        "data_dir": tiny_dir,
        "ticks": read_ticks(spark, tiny_dir),
        "tick_stream": stream_table(spark, tiny_dir, "price_ticks"),
    }
    for n, example in enumerate(re.findall(r"```python\n(.*?)```", README, re.DOTALL)):
        namespace["output"] = str(tmp_path / str(n))
        exec(example, namespace)

    query = namespace["query"]
    try:
        while query.lastProgress is None:
            query.awaitTermination(1)
    finally:
        query.stop()
    results = [
        namespace["summary"],
        namespace["curve"],
        Store(spark, namespace["output"]).read("alerts"),
    ]
    assert not any(df.isEmpty() for df in results)
