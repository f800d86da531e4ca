"""Declarative column mappings: select, rename and convert columns from a list of rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.columns import built_once
from intakeflow.functions.numbers import convert_text, normalise_type
from intakeflow.sources.tables import PATIENT_MAPPING, PATIENT_RAW_SCHEMA


@dataclass(frozen=True)
class Rule:
    source: str
    source_type: str
    target: str
    target_type: str


# The raw layer's mapping: every landing column keeps its name and gets its raw type.
PATIENT_RULES = [Rule(name, typ, name, typ) for name, typ in PATIENT_RAW_SCHEMA]


def rules_from_table(mapping_rules: DataFrame, mapping_name: str = PATIENT_MAPPING) -> list[Rule]:
    """Load one mapping's rules, in position order.

    A mapping is configuration (tens of rows) and is needed on the driver to build the projection.
    """
    rows = (
        mapping_rules.filter(F.col("mapping_name") == mapping_name)
        .select("position", "source_column", "source_type", "target_column", "target_type")
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"mapping {mapping_name!r} has no rules")
    return [Rule(r.source_column, r.source_type, r.target_column, r.target_type) for r in rows]


def keep_new_columns(rules: list[Rule], columns: list[str]) -> list[Rule]:
    """``rules``, then a text column for each of ``columns`` that no rule reads or fills, ignoring case."""
    known = {name.lower() for rule in rules for name in (rule.source, rule.target)}
    return rules + [Rule(c, "string", c, "string") for c in columns if c.lower() not in known]


@built_once
def mapping_exprs(columns: tuple[str, ...], rules: tuple[Rule, ...]) -> list[F.Column]:
    """One expression per rule: the source column found ignoring case, converted to the target type.

    A missing source column gives NULL; a failed conversion gives NULL, never an error.  The source
    type is informational and does not gate the conversion.
    """
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    exprs = []
    for r in rules:
        target_type = normalise_type(r.target_type)
        src = by_lower.get(r.source.lower())
        if src is None:
            exprs.append(F.lit(None).cast(target_type).alias(r.target))
        else:
            exprs.append(convert_text(F.col(f"`{src}`"), target_type).cast(target_type).alias(r.target))
    return exprs


def apply_mapping(df: DataFrame, rules: list[Rule], keep: list[str] = ()) -> DataFrame:
    """Project ``df`` through the rules: targets in rule order, unlisted columns dropped.

    ``keep`` names extra columns to carry in front (for example file_id to trace rows to objects).
    """
    return df.select(*[F.col(k) for k in keep], *mapping_exprs(tuple(df.columns), tuple(rules)))
