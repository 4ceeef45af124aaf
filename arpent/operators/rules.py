"""Named row-level validation rules, evaluated in a single pass over the data.

A rule set maps each rule name to a SQL condition that is true for rows that violate it. A
condition that evaluates to null because of a missing value is not a violation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def out_of_range(value_sql: str, lower_bound: float, upper_bound: float) -> str:
    """Build a SQL condition matching out-of-range values. Values equal to a bound are valid."""
    return f"({value_sql} < {lower_bound} OR {value_sql} > {upper_bound})"


def violates_any(rules: Rules) -> Column:
    """Return whether the row violates at least one rule. The result is never null."""
    return F.expr(
        f"({' OR '.join(f'({condition})' for condition in rules.values())}) IS TRUE"
    )


def broken_rules(rules: Rules) -> Column:
    """Return an array of the names of the rules that the row violates, in rule set order."""
    name_arrays = (
        f"if({condition}, array({_sql_string_literal(name)}), array())"
        for name, condition in rules.items()
    )
    return F.expr(f"concat({', '.join(name_arrays)})")


def violations(df: DataFrame, rules: Rules, rule_col: str) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``rule_col``."""
    return df.where(violates_any(rules)).withColumn(
        rule_col, F.explode(broken_rules(rules))
    )


def count_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row of counts per rule, even for empty input. Requires an ``id`` column.

    Output columns: the rule's ``position`` and name (``rule``), the number of rows ``checked``,
    the number of ``violations``, the lowest violating id (``first_id``), and ``first_violations``,
    the number of violating rows that pass all earlier rules.
    """
    indexed_rules = list(enumerate(rules.items(), start=1))
    when_clauses = " ".join(
        f"WHEN {condition} THEN {position}"
        for position, (_, condition) in indexed_rules
    )
    count_structs = (
        f"""struct(
            {position} AS position, {_sql_string_literal(name)} AS rule, count(*) AS checked,
            count_if({condition}) AS violations, min(if({condition}, id, NULL)) AS first_id,
            count_if(_first_broken = {position}) AS first_violations)"""
        for position, (name, condition) in indexed_rules
    )
    evaluated_df = df.selectExpr("*", f"CASE {when_clauses} END AS _first_broken")
    return evaluated_df.selectExpr(
        f"array({', '.join(count_structs)}) AS counts"
    ).selectExpr("inline(counts)")
