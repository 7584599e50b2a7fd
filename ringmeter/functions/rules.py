"""Row validation against named rules, so that rejected rows carry their failure reasons.

Each rule is a SQL predicate that is true when the rule is violated. A null result is not a violation.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def any_null(*columns: str) -> str:
    """Build a SQL predicate that is true if any of the columns is null."""
    return " OR ".join(f"{column} IS NULL" for column in columns)


def any_too_long(max_lengths: Mapping[str, int]) -> str:
    """Build a SQL predicate that is true if any string column exceeds its maximum length in code points."""
    return " OR ".join(
        f"length({column}) > {max_length}" for column, max_length in max_lengths.items()
    )


def null_or_not_in(column: str, allowed_values: Collection[str]) -> str:
    """Build a SQL predicate that is true if a string column is null or not in ``allowed_values``."""
    return (
        f"{column} IS NULL OR {column} NOT IN ({', '.join(map(repr, allowed_values))})"
    )


def out_of_range(column: str, bounds: tuple[int, int]) -> str:
    """Build a SQL predicate that is true if a number is outside ``bounds``. NaN is always out of range."""
    return f"{column} NOT BETWEEN {bounds[0]} AND {bounds[1]}"


def failed_rules(rules: Mapping[str, str]) -> Column:
    """Return a sorted array of the names of the rules a row violates."""
    name_exprs = ", ".join(f"if({rules[name]}, '{name}', '')" for name in sorted(rules))
    # array_compact would also work, but it disables whole-stage codegen.
    return expr(f"array_remove(array({name_exprs}), '')")


def passes_all_rules(rules: Mapping[str, str]) -> Column:
    """Return a boolean column that is true if a row violates no rules."""
    return expr(
        " AND ".join(f"({condition}) IS NOT TRUE" for condition in rules.values())
    )


def validate_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add ``is_valid`` and ``reasons`` columns. Filtering on the flag avoids building the reasons array."""
    return df.withColumns(
        {"is_valid": passes_all_rules(rules), "reasons": failed_rules(rules)}
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows, without the validation columns."""
    return validated_df.filter("is_valid").drop("is_valid", "reasons")


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their original values and failure ``reasons``."""
    return validated_df.filter("NOT is_valid").drop("is_valid")
