"""Finds personal data in texts, and the words that give it away.

Patterns find email addresses, IP addresses, card numbers and phone numbers.  Masking those
may not be enough: a name that only ever stands beside one address still tells whose it is.
So the corpus says how strongly a word reveals a value.  What the word tells about the value
is their pointwise mutual information: how much more often documents with the word hold the
value than documents do at large.  An address in every footer is no news in any document, so no
word reveals it.  Where a telling word also comes with the value in a large share of its
documents it is removed wherever it stands, and where the share is lower it is generalised.

Everything here is Spark expressions and joins.  Positions count characters from 0, and ends
are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statuslake.session import stored

# Possessive repeats and the looks behind keep the time linear in the text: a pattern is tried
# only where a run of its characters starts, which is where its leftmost match lies.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    # 14 to 19 digits that no further digit joins
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "generalised", "removed")
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
WORD = r"\p{L}{3,}+"
#: Tables of up to so many words or values are sent to every task.
SPREAD = 1_000_000
SPANS = "array<struct<start:int,end:int,kind:int>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """``start, end, value`` of every match: the texts between matches give the places."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1))
    between = F.split(text, pattern, -1)
    parts = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("found"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["value"])
        own = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(done["found"], own).alias("found"))

    return F.aggregate(parts, empty, add, lambda done: done["found"])


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    from_last = F.split(F.reverse(digits), "")
    value = F.transform(F.filter(from_last, lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(value, F.lit(0), lambda a, v: a + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def personal_values(text: Column) -> Column:
    """``start, end, kind, value`` of the personal data in a text, by start and then kind."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    fits = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda x: luhn(digits(x)),
        "phone": lambda x: F.length(digits(x)).between(10, 15),
    }
    # most texts lack the sign that a pattern needs
    sign = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9](?:[ -]?[0-9]){13}"), "phone": text.contains("+")}
    none = F.expr("cast(array() as array<struct<start:int,end:int,kind:int,value:string>>)")
    found = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        own = F.filter(matches(text, pattern), fits[kind])
        found.append(F.when(sign[kind], F.transform(own, _named(i))).otherwise(none))
    return F.array_sort(F.concat(*found), _by_start)


def _named(kind: int) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))


def _by_start(a: Column, b: Column) -> Column:
    first = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return F.when(first != 0, first).otherwise(a["end"] - b["end"])


def find_disclosures(docs: DataFrame, support: int = 3, generalise: float = 0.2, remove: float = 0.5, bits: float = 4) -> DataFrame:
    """``doc_id, key, values, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``values`` is the personal data as in :func:`personal_values`; ``spans`` adds every
    word that reveals a value of any document, as ``start, end, kind`` with the place of the
    kind in ``KINDS``.  A word reveals a value if at least ``support`` documents hold both, they
    are at least the share ``generalise`` (or ``remove``) of all that hold the word, and that
    share is at least ``2**bits`` times the value's share of all documents.  For the latter,
    ``support * 2**bits`` more documents without the value are added to any corpus: a few
    documents alone can't show that a value is common.
    Words are runs of three or more letters, whatever their case; parts of personal data are
    not among them.

    Null and empty texts have no spans.  ``key`` names a row by its ``doc_id`` and text;
    repeated rows come back as often as they occur, and count once.  Other columns are
    ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    full = docs.withColumn("values", personal_values(F.col("text")))
    found = stored(full.select("doc_id", "key", "values"), "values")
    names = F.array_distinct(F.transform("values", lambda v: F.xxhash64(v["kind"], v["value"])))
    # repeated rows count once
    rows = stored(found.groupBy("key").agg(F.count("*").alias("copies"), F.first(names).alias("names")), "rows")
    documents = rows.count() + support * 2**bits
    # a value of fewer documents has no word that reaches the support, and one of more is no news
    holders = rows.select(F.explode("names").alias("value")).groupBy("value").agg(F.count("*").alias("holders"))
    often = holders.where(F.col("holders").between(support, documents / 2**bits))
    apart = mask(F.col("text"), F.col("values"), F.array_repeat(F.lit(" "), len(KINDS)))
    beside = full.where(F.size("values") > 0).select("key", _words(apart).alias("words"), F.explode(names).alias("value"))
    beside = beside.join(_spread(often, "often"), "value").dropDuplicates(["key", "value"])
    pairs = beside.select("value", "holders", F.explode("words").alias("word")).groupBy("word", "value")
    joint = pairs.agg(F.count("*").alias("both"), F.first("holders").alias("holders")).where(F.col("both") >= support)
    repeated = _spread(rows.where("copies > 1").select("key", "copies"), "repeated")
    weighed = docs.join(repeated, "key", "left").select(F.explode(_words(F.col("text"))).alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    holding = weighed.groupBy("word").agg(F.round(F.sum("part")).alias("holding"))
    share = F.col("both") / F.col("holding")
    told = share * documents / F.col("holders") >= 2**bits
    kind = F.when(share >= remove, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    telling = _spread(joint.join(holding, "word").where((share >= generalise) & told).groupBy("word").agg(F.max(kind).alias("kind")), "telling")
    forms = docs.select("key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)))).alias("form"))
    held = forms.join(telling, F.lower("form") == F.col("word")).groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("form", "kind"))).alias("forms"))
    texts = docs.select("key", "text").join(held, "key").withColumn("values", personal_values(F.col("text")))
    more = texts.select("key", _places(F.col("text"), F.col("forms"), F.col("values")).alias("more")).dropDuplicates(["key"])
    base = F.transform("values", lambda v: F.struct(v["start"].alias("start"), v["end"].alias("end"), v["kind"].alias("kind")))
    spans = F.array_sort(F.concat(base, F.coalesce("more", F.expr(f"cast(array() as {SPANS})"))), _by_start)
    return found.join(more, "key", "left").select("doc_id", "key", "values", spans.alias("spans"))


def _words(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), F.lower))


def _spread(table: DataFrame, name: str) -> DataFrame:
    """``table``, stored, and sent to every task unless it is very long."""
    table = stored(table, name)
    return F.broadcast(table) if table.count() <= SPREAD else table


def _places(text: Column, forms: Column, values: Column) -> Column:
    """``start, end, kind`` of each word in ``forms``, a map to kinds, outside of the values."""
    found = matches(text, F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(forms), "|"), F.lit(r")(?!\p{L})")))
    apart = F.filter(found, lambda w: ~F.exists(values, lambda v: (w["start"] < v["end"]) & (v["start"] < w["end"])))
    return F.transform(apart, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), forms[w["value"]].alias("kind")))


def mask(text: Column, spans: Column, labels: Column | None = None) -> Column:
    """The text with each span replaced by its kind in brackets, or removed.

    ``labels`` lists other replacements, one for each of ``KINDS``.

    Of spans that overlap, the first names the whole stretch.
    """
    if labels is None:
        labels = F.array(*[F.lit("" if k == "removed" else "[WORD]" if k == "generalised" else f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        own = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), labels[span["kind"]])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], F.concat(done["parts"], own)).otherwise(done["parts"]).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of ``text``, and the words that reveal it, masked.

    All columns and rows stay; null texts stay null.
    """
    found = find_disclosures(docs).where(F.size("spans") > 0).select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    key = F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit("")))
    masked = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.col("_spans")))
    joined = docs.join(found, key == F.col("_key"), "left")
    return joined.select(*[masked.alias(c) if c == "text" else F.col(c) for c in docs.columns])
