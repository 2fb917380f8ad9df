"""Maps read from JSON objects, with a repeated key resolved to its last occurrence.

Spark keeps every occurrence of a repeated key when it reads a JSON object into a
map, and a lookup returns the first one; JSON readers conventionally keep the last.
Fixed field sets are therefore read as structs (which keep the last occurrence), and
open-ended objects go through :func:`last_wins`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_wins(m: Column) -> Column:
    """``m`` with each repeated key reduced to its last entry (order otherwise kept)."""
    entries = F.map_entries(m)
    kept = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                    lambda x: x["key"] == e["key"]))
    return F.map_from_entries(kept)


def struct_schema(fields: list[str], extra: str = "") -> str:
    """DDL of a struct of text fields (names quoted), plus optional extra fields."""
    body = ",".join(f"`{f}`:string" for f in fields)
    return f"struct<{body}{',' + extra if extra else ''}>"


END = ',{"text_ends":1}]'


def object_schema(fields: str) -> str:
    """Schema to read the text of :func:`single_object_sql` with, given the object's fields (DDL)."""
    return f"array<struct<{fields},text_ends:int>>"


def ends_with_object(parsed: Column) -> Column:
    """Whether nothing but surplus braces followed the object that was read."""
    return F.coalesce(F.get(parsed, F.lit(1)).getField("text_ends").isNotNull(), F.lit(False))


# JSON readers give a number's value; these spellings differ from its shortest one.
INEXACT_NUMBER = r":\s*(?:-0|-?[0-9]+[.eE])"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_FIELD = rf'\G((?:[^"]++|{_STRING}(?!\s*+:\s*+-?[0-9]))*+{_STRING}\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)'


def quoted_numbers(text: Column) -> Column:
    """JSON text with every number that is a field's value put in quotes, so that it is read
    as it is written."""
    return F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"')


def quoted_numbers_sql(text: str) -> str:
    pattern = _NUMBER_FIELD.replace("\\", "\\\\")
    return f"regexp_replace({text}, '{pattern}', '$1\"$2\"')"


def object_elements_sql(array: str) -> str:
    """SQL text for the elements of a JSON array as text, null for a string with object text in it."""
    kinds = f"from_json({array}, 'array<variant>')"
    return (f"CASE WHEN {array} rlike '[\\\\[,][\\\\s]*\"[\\\\s]*[{{]' AND {kinds} IS NOT NULL "
            f"THEN transform(from_json({array}, 'array<string>'), "
            f"(e, i) -> CASE WHEN startswith(schema_of_variant(get({kinds}, i)), 'OBJECT') THEN e END) "
            f"ELSE from_json({array}, 'array<string>') END")


def single_object_sql(text: str) -> str:
    """SQL text that makes the JSON object ``text`` the first element of an array, without
    surplus closing braces after it.

    A JSON reader stops after the first value and ignores what follows.  Here an object
    that marks the end follows, so a text with anything else after its own object does not
    have it as second element (:func:`ends_with_object`).  Only texts that end in two braces can have a surplus; in
    those, braces outside strings are counted."""
    marks = r"""regexp_replace(replace(replace(t, '\\\\', ''), '\\"', ''), '"[^"]*"', '')"""
    surplus = f"transform(array({marks}), m -> greatest(0, length(replace(m, '{{', '')) - length(replace(m, '}}', ''))))[0]"
    kept = f"concat(substring_index(t, '}}', length(t) - length(replace(t, '}}', '')) - {surplus}), '}}')"
    cut = f"transform(array({kept}), k -> concat('[', k, replace(substr(t, length(k) + 1), '}}', ' '), '{END}'))[0]"
    return (f"transform(array({text}), t -> CASE WHEN t rlike '[}}][\\\\x00-\\\\x20]*[}}]$' THEN {cut} "
            f"ELSE concat('[', t, '{END}') END)[0]")


def parsed_rows(df, keep: list, parsed: Column, valid, alias: str):
    """``keep`` columns plus ``parsed`` (as ``alias``) for rows where ``valid(parsed)``.

    Rows are dropped by a generator over a zero- or one-element array instead of a
    filter: a filter on a parsed field would be pushed below the projection with
    the parse inlined into it, parsing every row twice or more."""
    return df.select(*keep, F.explode(F.filter(F.array(parsed), valid)).alias(alias))
