"""Check that the code examples in the documentation run."""

import json
import re
from pathlib import Path
from tests.building import write_files
from tests.comparing import assert_rows_equal

ROOT = Path(__file__).parents[1]


def run_example(doc_path, spark, placeholder, data_path):
    text = (ROOT / doc_path).read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", text, re.DOTALL)
    namespace = {"spark": spark}
    exec(example.replace(json.dumps(placeholder), json.dumps(data_path)), namespace)
    return namespace


def test_readme_example_runs(spark, awkward_dir, capsys):
    run_example("README.md", spark, "data", awkward_dir)
    assert "rating_4.5" in capsys.readouterr().out


def test_operators_example_runs(spark, tmp_path):
    offers = [
        {"link": "a", "cost": ["$1–2", "million"]},
        {"link": "a", "Price": "$3,000"},
        {},
    ]
    input_dir = write_files(tmp_path, {"offers.json": json.dumps(offers)})
    prices_df = run_example("docs/operators.md", spark, "offers.json", input_dir)[
        "prices"
    ]
    assert_rows_equal(prices_df.select("link", "dollars"), [("a", 2e6)])
