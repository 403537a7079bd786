"""Party and issue rules.

A post's party comes from its lower-cased tag string: the first rule whose
substring occurs wins. Matching is by substring on purpose, so
'#grandparents' counts as NDP and '#begun' mentions the gun issue, while
'#liberal' and '#cpc' stay unlabelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (substring, party code) rules; the first match wins.
PARTY_RULES: tuple[tuple[str, str], ...] = (
    ("liberals", "L"),
    ("conservatives", "C"),
    ("ndp", "N"),
)
# Label stored for posts no rule matches (a string, not a null).
UNLABELLED = "None"
PARTIES = ("L", "C", "N")
# Display names of the party codes.
PARTY_NAMES = {"L": "Liberals", "C": "CPC", "N": "NDP"}
# Campaign issues, matched as substrings of the tag string.
ISSUES = ("climate", "health", "gun", "corruption")


def label_party(tags: Column, rules: Sequence[tuple[str, str]] = PARTY_RULES,
                unlabelled: str | None = UNLABELLED) -> Column:
    """Label of the first rule whose substring occurs in ``tags``."""
    expr = None
    for needle, label in rules:
        cond = tags.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(unlabelled)) if expr is not None else F.lit(unlabelled)


def matching_issues(tags: Column, issues: Sequence[str] = ISSUES) -> Column:
    """Array of the issues whose name occurs in ``tags`` (each at most once)."""
    return F.filter(F.array(*[F.lit(i) for i in issues]), lambda i: F.coalesce(F.instr(tags, i) > 0, F.lit(False)))


def party_name(party: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in PARTY_NAMES.items() for x in kv])
    return m[party]
