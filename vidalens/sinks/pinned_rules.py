"""Ensure that jobs that update stored counts incrementally use the same rules on every run."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from vidalens.files import Files
from vidalens.rules import Rules

RULES_FILE = "_rules.json"


def pin_rules(spark: SparkSession, root: str, rules: Rules) -> None:
    """Save the rules under ``root`` on the first run; raise ValueError if they later differ.

    Counts computed under different rules must not be summed. Even with unchanged settings, the
    default year would change the rules on the first restart in a new calendar year.
    """
    fs = Files(spark, root)
    path = f"{root}/{RULES_FILE}"
    current = asdict(rules)
    if not fs.exists(path):
        fs.write_line(path, json.dumps(current))
        return
    saved = json.loads(fs.read_line(path))
    if mismatches := [
        f"{name}={value}" for name, value in saved.items() if current[name] != value
    ]:
        raise ValueError(
            f"{root} was counted with {', '.join(mismatches)}; use the same rules"
        )
