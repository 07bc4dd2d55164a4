"""Tests that the documentation stays in sync with the code."""

import ast
import re
from pathlib import Path

from flowtally.plans.catalogue import all_queries

ROOT = Path(__file__).parent.parent


def parse_first_column(markdown):
    return re.findall(r"^\| `(\w+)` \|", markdown, re.MULTILINE)


def test_every_query_is_documented_once():
    _, _, query_sections = (ROOT / "docs/queries.md").read_text().split("\n## ", 2)
    assert sorted(parse_first_column(query_sections)) == sorted(all_queries())


def test_package_imports_follow_readme_dependency_order():
    documented_names = parse_first_column((ROOT / "README.md").read_text())
    packages = [
        name for name in documented_names if (ROOT / "flowtally" / name).is_dir()
    ]
    assert len(packages) == len(list(ROOT.glob("flowtally/*/__init__.py")))
    for index, package in enumerate(packages):
        forbidden_prefixes = tuple(
            f"flowtally.{name}" for name in packages[index + 1 :]
        )
        for file in ROOT.glob(f"flowtally/{package}/*.py"):
            for node in ast.walk(ast.parse(file.read_text())):
                if isinstance(node, ast.ImportFrom):
                    assert not node.module.startswith(forbidden_prefixes), file
