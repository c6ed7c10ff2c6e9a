"""Test that the code examples in the text operators' README run."""

import re
from pathlib import Path

import barflow.llm


def test_readme_examples_run(spark, tiny_dir, tmp_path):
    readme = (
        Path(barflow.llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    )
    namespace = {"spark": spark, "data_dir": tiny_dir, "output": str(tmp_path)}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert not namespace["cleaned"].isEmpty() and not namespace["sequences"].isEmpty()
