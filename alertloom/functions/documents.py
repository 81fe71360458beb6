"""Strict parsing of JSON documents in string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a projected expression into every filter that references it. Generator output
    is never inlined, so the columns are wrapped in a single-row generator.
    """
    return rows.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def parse_json_objects(
    rows: DataFrame, **documents: tuple[Column | str, str]
) -> DataFrame:
    """Add a struct for each `name=(text, fields)`, null unless the text is exactly one JSON object.

    On its own, `from_json` ignores anything after the first value and returns partial results for
    truncated input. Wrapping the text in an array with a trailing sentinel forces a full parse.
    The sentinel holds a hash of the text, so the input cannot forge it and close the wrapper early.
    """
    parsed = {}
    for name, (text, fields) in documents.items():
        checksum = F.xxhash64(text)
        wrapped = F.concat(
            F.lit('{"items":['), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
        )
        schema = f"items array<struct<{fields}, _seal string>>, corrupt string"
        parsed |= {
            name: F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
            f"{name}_seal": checksum.cast("string"),
        }
    unwrap_template = """IF(
        {0}.corrupt IS NULL AND size({0}.items) = 2 AND get({0}.items, 1)._seal = {0}_seal,
        {0}.items[0], NULL)"""
    return (
        evaluate_once(rows, **parsed)
        .withColumns({name: F.expr(unwrap_template.format(name)) for name in documents})
        .drop(*(parsed.keys() - documents.keys()))
    )
