"""Values of a JSON text exactly as they are written, without the white space between them.

A JSON parser gives ``1.50`` back as ``1.5`` and ``\\u00e9`` as ``é``.  Here the text is parted
into its tokens (strings, numbers, brackets, commas) and scanned once, counting how deep each
token lies; a value is the tokens from behind its key to the comma or bracket that ends it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENS = r'("(?:[^"\\]++|\\.)*+"|[{}\[\]:,]|[^\s{}\[\]:,"]++)'
FOUND = "array<struct<path:string,first:int,size:int>>"


def exact_values(text: Column, paths: list[str]) -> Column:
    """``path, value`` of each value at ``paths`` (``key`` or ``key.key``) of a JSON object.

    The text must be one well-formed object.
    """
    inner = {p.split(".")[0] for p in paths if "." in p}
    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("depth"), F.lit("").alias("token"), F.lit("").alias("above"),
        F.lit("").alias("path"), F.lit(0).alias("first"), F.lit(0).alias("level"), F.expr(f"cast(array() as {FOUND})").alias("found"),
    )

    def step(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        key = F.substring(state["token"], 2, F.length(state["token"]) - 2)
        names_value = (token == ":") & (state["depth"] <= 2)
        path = F.when(state["depth"] == 1, key).otherwise(F.concat(state["above"], F.lit("."), key))
        opens = names_value & path.isin(paths)
        # a comma or bracket beside the key ends its value
        closes = (state["path"] != "") & (state["depth"] == state["level"]) & token.isin(",", "}")
        value = F.struct(state["path"].alias("path"), state["first"].alias("first"), (state["at"] - state["first"]).alias("size"))
        return F.struct(
            (state["at"] + 1).alias("at"),
            depth.alias("depth"),
            token.alias("token"),
            F.when(names_value & (state["depth"] == 1), F.when(key.isin(*inner), key).otherwise("")).otherwise(state["above"]).alias("above"),
            F.when(opens, path).when(closes, "").otherwise(state["path"]).alias("path"),
            F.when(opens, state["at"] + 1).otherwise(state["first"]).alias("first"),
            F.when(opens, state["depth"]).otherwise(state["level"]).alias("level"),
            F.when(closes, F.concat(state["found"], F.array(value))).otherwise(state["found"]).alias("found"),
        )

    def cut(tokens: Column) -> Column:
        found = F.aggregate(tokens, start, step, lambda state: state["found"])
        text_of = lambda v: F.array_join(F.slice(tokens, v["first"] + 1, v["size"]), "")
        return F.transform(found, lambda v: F.struct(v["path"].alias("path"), text_of(v).alias("value")))

    # the one-element array names the tokens, so that they are found once
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(TOKENS), F.lit(1))), cut)[0]


def value_at(values: Column, path: str) -> Column:
    """The value at ``path`` of :func:`exact_values`: null if the key is absent or holds null."""
    own = F.filter(values, lambda v: v["path"] == path)
    return F.nullif(F.try_element_at(own, F.lit(-1))["value"], F.lit("null"))
