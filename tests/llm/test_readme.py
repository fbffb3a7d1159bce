"""The examples in the README of the corpus operators run as they are written."""

import re
from pathlib import Path

from learnframe import llm


def test_examples(spark, large_tables, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    tables = ("labels", "benchmark", "pages", "embeddings")
    names = {name: large_tables.frame(name) for name in tables}
    names |= {
        "spark": spark,
        "folder": tmp_path,
        "docs": large_tables.frame("documents"),
    }
    exec("\n".join(re.findall("```python\n(.*?)```", readme, re.DOTALL)), names)
    assert {row.source for row in names["shards"].collect()} == {"src0", "src1"}
    counted = sum(row.documents for row in names["totals"].collect())
    assert counted == sum(doc["source"] != "src3" for doc in large_tables["documents"])
