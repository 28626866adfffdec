"""Column expressions over package.json text.

A manifest is valid only when its whole content is one JSON object: no byte
order mark, no single quotes, no trailing commas, no NaN. Spark's JSON reader
is configured strictly, the text must start with "{" and end with "}", and put
in brackets it must be a list of one value, so nothing may follow the object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "name variant, dependencies string, devDependencies string, _corrupt_record string"
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
# JSON white space only; a leading U+FEFF makes the text invalid.
_OBJECT_TEXT = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"

SECTIONS = ("dependencies", "devDependencies")


def parse_manifest(content: Column) -> Column:
    """Struct of the top-level name (variant) and the raw JSON of both sections.

    A section is null unless its value is an object or a list, so text that looks like one does not count.
    """
    parsed = F.from_json(content, MANIFEST_SCHEMA, STRICT_JSON)
    kinds = F.from_json(content, "dependencies variant, devDependencies variant", {"mode": "PERMISSIVE"})

    def section(name: str) -> Column:
        kind = F.schema_of_variant(kinds.getField(name))
        return F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), parsed.getField(name)).alias(name)

    return F.when(parsed.isNotNull(), F.struct(
        parsed.getField("name").alias("name"), *map(section, SECTIONS),
        parsed.getField("_corrupt_record").alias("_corrupt_record")))


def manifest_valid(content: Column, parsed: Column) -> Column:
    """True when the content is one valid JSON object; false otherwise, also for null."""
    return F.coalesce(
        content.isNotNull()
        & content.rlike(_OBJECT_TEXT)
        & parsed.isNotNull()
        & parsed.getField("_corrupt_record").isNull()
        & (F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1),
        F.lit(False),
    )


def manifest_name(parsed: Column, valid: Column) -> Column:
    """The top-level "name" when the manifest is valid and the value is a string."""
    name = parsed.getField("name")
    return F.when(valid & (F.schema_of_variant(name) == F.lit("STRING")), F.variant_get(name, "$", "string"))


def section_size(section_json: Column) -> Column:
    """Distinct keys of an object section, length of an array section, else 0."""
    return F.coalesce(
        F.when(section_json.startswith("{"), F.size(F.array_distinct(F.json_object_keys(section_json))))
        .when(section_json.startswith("["), F.json_array_length(section_json)),
        F.lit(0),
    ).cast("long")


def section_entries(section_json: Column) -> Column:
    """array<struct<package, spec>> of a section.

    Object form: one entry per key, the last value winning for a repeated
    key; spec is the value when it is a JSON string, else null. Array form:
    one entry per string element with null spec. Anything else: empty.
    """
    as_map = F.from_json(section_json, "map<string,variant>")
    # map_from_entries applies the session's last-wins rule to repeated keys.
    deduped = F.map_from_entries(F.map_entries(as_map))
    from_object = F.transform(
        F.map_entries(deduped),
        lambda e: F.struct(
            e["key"].alias("package"),
            F.when(F.schema_of_variant(e["value"]) == F.lit("STRING"),
                   F.variant_get(e["value"], "$", "string")).alias("spec"),
        ),
    )
    as_array = F.from_json(section_json, "array<variant>")
    from_array = F.transform(
        F.filter(as_array, lambda v: F.schema_of_variant(v) == F.lit("STRING")),
        lambda v: F.struct(F.variant_get(v, "$", "string").alias("package"), F.lit(None).cast("string").alias("spec")),
    )
    empty = F.array().cast("array<struct<package:string,spec:string>>")
    return F.coalesce(
        F.when(section_json.startswith("{"), from_object).when(section_json.startswith("["), from_array),
        empty,
    )
