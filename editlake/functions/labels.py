"""Code-to-label lookups used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Namespace labels of the full breakdown (namespace 4 is the project label).
NAMESPACE_LABELS = {0: "Article", 1: "Talk", 2: "User", 3: "User Talk",
                    6: "File", 10: "Template", 14: "Category", 100: "Portal"}
#: Namespace labels of the brief breakdown (File and Portal fall into Other).
NAMESPACE_LABELS_BRIEF = {0: "Article", 1: "Talk", 2: "User", 3: "User Talk",
                          10: "Template", 14: "Category"}
#: Default label of namespace 4, the wiki's project namespace.
DEFAULT_PROJECT_LABEL = "Project"
OTHER_LABEL = "Other"

#: Activity segments for quartiles 1 to 4.
QUARTILE_LABELS = ["Power Editor", "Active Editor", "Casual Editor", "Infrequent Editor"]

#: Edit-war status labels, tested in this order on the rounded score.
WAR_HIGH = "High Risk — Edit War"
WAR_CONTESTED = "Contested"
WAR_SINGLE = "Single Editor"
WAR_NORMAL = "Normal"

#: Vandalism risk levels by minimum score.
RISK_LEVELS = [(5, "CRITICAL"), (3, "HIGH"), (2, "MEDIUM")]
RISK_LOW = "LOW"


def namespace_label(ns: Column, project_label: str = DEFAULT_PROJECT_LABEL,
                    brief: bool = False) -> Column:
    labels = dict(NAMESPACE_LABELS_BRIEF if brief else NAMESPACE_LABELS)
    labels[4] = project_label
    expr = None
    for code in sorted(labels):
        cond = ns == F.lit(code)
        expr = F.when(cond, F.lit(labels[code])) if expr is None else expr.when(cond, F.lit(labels[code]))
    return expr.otherwise(F.lit(OTHER_LABEL))


def quartile_label(quartile: Column) -> Column:
    expr = F.when(quartile == 1, F.lit(QUARTILE_LABELS[0]))
    for i, label in enumerate(QUARTILE_LABELS[1:], start=2):
        expr = expr.when(quartile == i, F.lit(label))
    return expr


def war_status(score: Column, unique_editors: Column) -> Column:
    return (F.when(score > 1000, F.lit(WAR_HIGH))
            .when(score > 100, F.lit(WAR_CONTESTED))
            .when(unique_editors == 1, F.lit(WAR_SINGLE))
            .otherwise(F.lit(WAR_NORMAL)))


def risk_level(score: Column) -> Column:
    expr = None
    for floor, label in RISK_LEVELS:
        cond = score >= floor
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RISK_LOW))
