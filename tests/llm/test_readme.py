import re
from pathlib import Path

from quayside import llm


def test_readme_examples_run(spark, data_root):
    namespace = {"spark": spark, "folder": str(data_root / "sf0.001")}
    readme = Path(llm.__file__).with_name("README.md").read_text()
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    sequences = namespace["sequences"].collect()
    assert sequences and all(
        len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences
    )
