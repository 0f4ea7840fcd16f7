import re
from pathlib import Path

from tests.support import to_multiset

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, deliver, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.build_session", lambda: spark)
    deliver(
        "payments/first.csv", "payer,cents", "ann,5", "ann,7", "bob,200000", "eve,many"
    )
    namespace = {"root": str(tmp_path)}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    analyst_df = namespace["policy"].view(namespace["totals"].read(), "ANALYST")
    assert to_multiset(analyst_df.select("payer", "cents_sum")) == to_multiset(
        [("a*", 12)]
    )
