"""JSON text <-> nested status records.

All raw JSON goes through one parser, ``from_json`` against the declared
``STATUS`` schema, so a status parses the same way in batch, daily and streaming
jobs.  Lines are judged one at a time:

* blank: no non-whitespace character;
* malformed: not exactly one JSON object (cut off, HTML, trailing content such as
  a second object) or a known field of the wrong type (a counter given as text);
* no_id: a well-formed object whose ``id_str`` is missing, null or empty;
* accepted: everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from statuslake.schema import CORRUPT_COLUMN, STATUS, STATUS_WITH_CORRUPT

def is_blank(line: Column) -> Column:
    """True when the line has no non-whitespace character (null counts as blank)."""
    return ~F.coalesce(line.rlike(r"\S"), F.lit(False))


def is_single_json_object(line: Column) -> Column:
    """True when the text is exactly one JSON object with nothing after it.

    The text becomes the first element of an array whose second is a hash of the
    text.  A second object, a list, a cut-off line or anything after the object
    moves or hides that hash.
    """
    mark = F.hex(F.xxhash64(line))
    wrapped = F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]'))
    one = (F.get_json_object(wrapped, "$[1]") == mark) & (F.json_array_length(wrapped) == 2)
    return line.rlike(r"^\s*\{") & F.coalesce(one, F.lit(False))


def has_text_fields(line: Column) -> Column:
    """False when a known text field holds something else than text or null.

    ``from_json`` would turn a number into text.  A search for the keys finds the few
    lines where one may hold another value; only those are parsed again to see where.
    """
    keys = "|".join(sorted({path[-1] for path in TEXT_PATHS}))
    suspect = line.rlike(rf'(?<!\\)"(?:{keys})"\s*:\s*(?!["\s]|null)')
    record = F.try_parse_json(line)
    wrong = F.lit(False)
    for path in TEXT_PATHS:
        value = F.try_variant_get(record, "$." + ".".join(path), "variant")
        wrong = wrong | ~F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin("STRING", "VOID")
    return ~F.when(suspect, wrong).otherwise(F.lit(False))


def _text_paths(schema: StructType, above: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    found = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            found += _text_paths(field.dataType, (*above, field.name))
        elif field.dataType == StringType() and field.name not in OPAQUE:
            found.append((*above, field.name))
    return found


#: Fields that may hold any JSON value.
OPAQUE = ("geo", "coordinates", "contributors")
TEXT_PATHS = _text_paths(STATUS)


def parse_status(line: Column) -> Column:
    """Parse a line into a ``STATUS`` struct plus ``_corrupt_record``.

    Type errors anywhere in the record (also inside ``retweeted_status``) set
    ``_corrupt_record``; unknown keys are ignored; opaque fields come back as
    compact JSON text.
    """
    return F.from_json(
        line,
        STATUS_WITH_CORRUPT,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"},
    )


def status_json(status: Column) -> Column:
    """Serialize a status struct to one JSON line, writing null fields as null."""
    return F.to_json(status, {"ignoreNullFields": "false"})


def variant_type(value: Column) -> Column:
    """The JSON type of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    named = F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array")
    return named.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").otherwise("number")
