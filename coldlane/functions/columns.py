"""Helpers for building column expressions for ``select`` and ``agg``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named_columns(**expressions: str | Column) -> list[Column]:
    """Return each expression aliased to its keyword. Strings are parsed as Spark SQL."""
    return [
        (
            expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def flag_columns(**conditions: str) -> list[Column]:
    """Return a non-null flag column per keyword: 1 where its condition is true, otherwise 0."""
    return named_columns(
        **{name: f"IF({condition}, 1, 0)" for name, condition in conditions.items()}
    )


def sum_columns(*columns: str, cast: str | None = None) -> list[Column]:
    """Sum each column, preserving its name and optionally casting the result to ``cast``."""
    template = f"CAST(sum({{}}) AS {cast})" if cast else "sum({})"
    return named_columns(**{column: template.format(column) for column in columns})


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the DataFrame's column names in order, omitting ``excluded``."""
    return [column for column in df.columns if column not in excluded]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def is_null_or_not_in(column: str, allowed: tuple[str, ...]) -> str:
    """Return a SQL predicate that is true when ``column`` is null or not in ``allowed``."""
    in_list = ", ".join(map(quoted, allowed))
    return f"({column} IN ({in_list})) IS NOT TRUE"


def true_first(condition: str) -> Column:
    """Return a sort key that orders rows matching ``condition`` first."""
    return expr(f"IF({condition}, 0, 1)")


def label_by_threshold(
    value: str, thresholds: dict[str, object], default: str
) -> Column:
    """Return the first label whose threshold ``value`` meets; ``thresholds`` must be descending."""
    when_clauses = " ".join(
        f"WHEN {value} >= {threshold} THEN '{label}'"
        for label, threshold in thresholds.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{default}' END")
