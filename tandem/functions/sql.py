"""The library's scalar functions as Spark SQL functions.

``register_sql_functions(spark)`` creates temporary SQL functions whose bodies
are SQL expressions, so Spark inlines them into the plan like built-ins: no
Python runs.  With them, the analyses can be written in ``spark.sql`` too:

    SELECT f[0] AS source, f[1] AS target
    FROM (SELECT pair_fields(value) AS f FROM pair_lines) WHERE size(f) >= 2
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Character class of the six ASCII white-space characters, in SQL string syntax.
_WS = "[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]"


def register_sql_functions(spark: SparkSession, prefix: str = "") -> list[str]:
    """Create the temporary SQL functions and return their names."""
    p = prefix
    statements = {
        f"{p}g2_term": f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}g2_term(
              cell DOUBLE, r DOUBLE, c DOUBLE, n DOUBLE) RETURNS DOUBLE
            RETURN CASE WHEN cell = 0 THEN 0.0D ELSE cell * ln(cell * n / (r * c)) END""",
        f"{p}g2": f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}g2(
              k11 BIGINT, k12 BIGINT, k21 BIGINT, k22 BIGINT) RETURNS DOUBLE
            RETURN round(greatest(2.0D * (
                {p}g2_term(k11, k11 + k12, k11 + k21, k11 + k12 + k21 + k22)
              + {p}g2_term(k12, k11 + k12, k12 + k22, k11 + k12 + k21 + k22)
              + {p}g2_term(k21, k21 + k22, k11 + k21, k11 + k12 + k21 + k22)
              + {p}g2_term(k22, k21 + k22, k12 + k22, k11 + k12 + k21 + k22)), 0.0D), 8)""",
        f"{p}pair_fields": f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}pair_fields(value STRING)
            RETURNS ARRAY<STRING> RETURN split(rtrim(value), ' ', 3)""",
        f"{p}entry_fields": f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}entry_fields(value STRING)
            RETURNS ARRAY<STRING>
            RETURN split(regexp_replace(value, '{_WS}+\\\\z', ''), '{_WS}+')""",
        f"{p}text_tokens": f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}text_tokens(text STRING)
            RETURNS ARRAY<STRING>
            RETURN coalesce(filter(split(text, '{_WS}+'), x -> x != ''), array())""",
    }
    for statement in statements.values():
        spark.sql(statement)
    return list(statements)
