"""Named functions for SQL users.

Scalar and table functions are SQL functions (``CREATE TEMPORARY FUNCTION ...
RETURN``), so Catalyst inlines them and they run as ordinary JVM expressions.  Only
the null-skipping mean needs a Python body, because SQL functions cannot hold an
aggregate; it is an Arrow-batched pandas aggregate.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from lumberyard.functions.jsonmaps import object_elements_sql, object_schema, quoted_numbers_sql, single_object_sql
from lumberyard.functions.text import CONTROL_AND_SPACE

# SQL text of a JVM-style trim: strip U+0000-U+0020 at both ends.
_WS_SQL = "'" + "".join(f"\\u{ord(c):04x}" for c in CONTROL_AND_SPACE) + "'"


def _sql_trim(expr: str) -> str:
    return f"btrim({expr}, {_WS_SQL})"


def _sql_split(text: str, pattern: str) -> str:
    """SQL form of :func:`lumberyard.functions.text.split_tokens`."""
    from_end = "array_position(transform(reverse(a), p -> p <> ''), true)"
    kept = f"slice(a, 1, CAST(CASE WHEN {from_end} > 0 THEN size(a) + 1 - {from_end} ELSE 0 END AS INT))"
    return (f"CASE WHEN {text} = '' THEN array('') "
            f"ELSE element_at(transform(array(split({text}, {pattern}, -1)), a -> {kept}), 1) END")


def register_member_functions(spark: SparkSession) -> None:
    """``add_name(name)`` and ``add_five(age)``."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION add_name(name STRING) RETURNS STRING "
              "RETURN concat('Name: ', coalesce(name, 'null'))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION add_five(x INT) RETURNS INT "
              "RETURN try_add(x, 5)")


def register_split_words(spark: SparkSession) -> None:
    """Table function ``split_words(text, pattern)`` -> rows ``(pos, world)``.

    The pattern is a regex delimiter; trailing empty tokens are dropped."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION split_words(text STRING, pattern STRING) "
        "RETURNS TABLE (pos INT, world STRING) "
        f"RETURN SELECT CAST(p AS INT) AS pos, w AS world "
        f"FROM (SELECT posexplode({_sql_split('text', 'pattern')}) AS (p, w))")


def register_log_functions(spark: SparkSession) -> None:
    """``base_field(line, key)`` and the table function ``event_rows(et)``.

    ``base_field`` returns ``st`` (trimmed server time), ``et`` (the raw event array)
    or a common field of an event line (last occurrence of a repeated key), ``''``
    when absent or unparsable.
    ``event_rows`` yields ``(event_pos, event_name, ett, event_json)`` per element of
    the event array that is an object with a non-null ``en`` field."""
    body = "substr(line, instr(line, '|') + 1)"
    body_t = _sql_trim(f"CASE WHEN instr(line, '|') > 0 THEN {body} ELSE '' END")
    rows = f"from_json({single_object_sql(body_t)}, '{object_schema('cm:string,et:variant')}')"
    exact = f"from_json({single_object_sql(quoted_numbers_sql(body_t))}, '{object_schema('cm:string')}')"
    ok = f"coalesce(startswith({body_t}, '{{') AND endswith({body_t}, '}}') AND get({rows}, 1).text_ends IS NOT NULL, false)"
    head = "CASE WHEN instr(line, '|') > 0 THEN substring_index(line, '|', 1) ELSE line END"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION base_field(line STRING, key STRING) "
        "RETURNS STRING RETURN CASE "
        f"WHEN NOT {ok} THEN '' "
        f"WHEN key = 'st' THEN {_sql_trim(head)} "
        f"WHEN key = 'et' THEN coalesce(to_json(get({rows}, 0).et), '') "
        f"ELSE coalesce(try_element_at(reverse(filter(map_entries(from_json(get({exact}, 0).cm, "
        "'map<string,string>')), e -> e.key = key)), 1).value, '') END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION event_rows(et STRING) "
        "RETURNS TABLE (event_pos INT, event_name STRING, ett STRING, event_json STRING) "
        "RETURN SELECT CAST(p AS INT) AS event_pos, m.en AS event_name, m.ett AS ett, "
        "e AS event_json FROM (SELECT p, e, from_json(e, 'struct<en:string,ett:string>') AS m "
        f"FROM (SELECT posexplode({object_elements_sql('et')}) AS (p, e))) "
        "WHERE m.en IS NOT NULL")


def register_null_skipping_mean(spark: SparkSession, name: str = "null_skipping_mean") -> None:
    """Named aggregate: mean of the non-null values, NaN when there are none.

    Batch jobs use the built-in form (``coalesce(avg(x), NaN)``), which aggregates
    partially before the shuffle; this registration gives SQL users the name."""
    spark.udf.register(name, _null_skipping_mean)


@pandas_udf(DoubleType())
def _null_skipping_mean(values: pd.Series) -> float:
    clean = values.dropna()
    return float(clean.mean()) if len(clean) else float("nan")
