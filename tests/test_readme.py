"""Check that the README stays in sync with the code."""

import re
from pathlib import Path

from tenorbook.plans.catalog import QUERIES

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text()


def test_every_query_is_listed():
    assert not [name for name in QUERIES if f"`{name}`" not in README]


def test_link_targets_exist():
    assert not [
        target
        for target in re.findall(r"]\((.+?)\)", README)
        if not (ROOT / target).exists()
    ]


def test_example_imports_resolve():
    exec("\n".join(re.findall(r"^from \S+ import .+$", README, re.MULTILINE)), {})
