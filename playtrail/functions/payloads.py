"""Extract typed fields from free-text event payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtrail.functions.arrays import let

_END_SENTINEL = "end of the payload"


def extract_json_field(payload: Column, name: str, sql_type: str) -> Column:
    """Extract a top-level ``bigint`` or ``string`` field from a well-formed JSON object.

    Returns null unless the field's type matches ``sql_type``. Values are not coerced: quoted and
    fractional numbers do not match ``bigint``.
    """

    def extract_field(parsed: Column) -> Column:
        value = F.try_variant_get(parsed, f"$[0].{name}", "variant")
        is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        type_matches = F.schema_of_variant(value) == sql_type.upper()
        return F.when(is_complete & type_matches, value.cast(sql_type))

    # Spark's parser ignores trailing content after the first value, so wrap the payload in an array.
    return let(
        F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END_SENTINEL}"]'))),
        extract_field,
    )
