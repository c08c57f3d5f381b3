"""Finding personal data, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. Words around them can reveal as much: a name that stands beside one
address in most places where it is used tells who owns the address. The corpus
shows which words do. A word discloses an entity when seeing the word leaves at
most so many bits of doubt about the entity, and when several texts agree or
chance would hardly bring the two together. Copies of one text count once. Such
words are reported wherever they stand, as spans of kind ``term``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import SPACE, WORD, documents, pin, row_key, whole_text

KINDS = ("email", "ip", "card", "phone", "term")

WINDOW = 5  # words on each side of an entity
SEVERAL = 3  # texts that agree; with fewer, chance must be unlikely
MAX_CHANCE = 0.05
MAX_DOUBT_BITS = 1.0

# Possessive and anchored forms of the plain patterns: they match the same text and never try a run twice.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"  # not part of a word at its ends
_BEFORE = rf"(?<![^\x20\x09-\x0D])(?:{WORD}+{SPACE}++){{0,{WINDOW}}}\p{{Punct}}{{0,9}}\z"
_AFTER = rf"\A\p{{Punct}}*+(?:{SPACE}++{WORD}+){{0,{WINDOW}}}"

_PLACE = "struct<start:int,end:int,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    size = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(size - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        small = lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
        return F.forall(F.split(value, r"\."), lambda p: small(p) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _located(found: Column, parts: Column) -> Column:
    """Matches with their places and the text before and after each; ``parts`` is what lies between them."""
    state = F.struct(F.lit(0).alias("i"), F.lit(0).alias("at"), F.array().cast(f"array<{_PLACE}>").alias("out"))

    def step(s: Column, value: Column) -> Column:
        start = s["at"] + F.length(F.get(parts, s["i"]))
        end = start + F.length(value)
        place = F.struct(
            start.alias("start"), end.alias("end"), value.alias("value"),
            F.get(parts, s["i"]).alias("before"), F.get(parts, s["i"] + 1).alias("after"),
        )
        return F.struct((s["i"] + 1).alias("i"), end.alias("at"), F.concat(s["out"], F.array(place)).alias("out"))

    return F.aggregate(found, state, step, lambda s: s["out"])


def _entities(docs: DataFrame) -> DataFrame:
    """(doc_id, key_a, key_b, row, entities) per document, found by form; with up to WINDOW words on either side.

    The keys are those of the text.
    """
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), whole_text(docs).alias("text"))
    none = F.array().cast("array<string>")
    key_a, key_b = row_key(F.col("text"))
    rows = rows.select(
        "doc_id", "text", key_a.alias("key_a"), key_b.alias("key_b"),
        *(
            F.when(F.contains("text", F.lit(mark)), F.regexp_extract_all("text", F.lit(_PATTERNS[kind]), F.lit(0)))
            .otherwise(none).alias(kind)
            for kind, mark in (("email", "@"), ("ip", "."), ("phone", "+"))
        ),
        F.regexp_extract_all("text", F.lit(_PATTERNS["card"]), F.lit(0)).alias("card"),
    )
    rows = rows.select(
        "doc_id", "key_a", "key_b",
        *(F.col(kind) for kind in _PATTERNS),
        *(
            F.when(F.size(kind) > 0, F.split("text", pattern, -1)).otherwise(none).alias(f"{kind}_parts")
            for kind, pattern in _PATTERNS.items()
        ),
    )

    def of_kind(kind: str, order: int) -> Column:
        right = F.filter(_located(F.col(kind), F.col(f"{kind}_parts")), lambda place: _valid(kind, place["value"]))
        return F.transform(
            right,
            lambda p: F.struct(
                p["start"].alias("start"), F.lit(order).alias("kind"), p["end"].alias("end"), p["value"].alias("value"),
                F.regexp_extract(p["before"], _BEFORE, 0).alias("before"),
                F.regexp_extract(p["after"], _AFTER, 0).alias("after"),
            ),
        )

    everything = F.concat(*(of_kind(kind, order) for order, kind in enumerate(_PATTERNS)))
    return rows.select("doc_id", "key_a", "key_b", F.monotonically_increasing_id().alias("row"), F.array_sort(everything).alias("entities"))


def _words(text: Column) -> Column:
    """The different words of a text, without punctuation at their ends."""
    words = F.transform(F.split(text, f"{SPACE}+"), lambda word: F.btrim(word, F.lit(_MARKS)))
    return F.array_distinct(F.filter(words, lambda word: word != ""))


def disclosing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """(term) for the words that give an entity away."""
    each = entities.select("row", "key_a", F.explode("entities").alias("e"))
    each = each.select("row", "key_a", F.lower("e.value").alias("entity"), F.concat_ws(" ", "e.before", "e.after").alias("near"))
    seen = each.groupBy("entity").agg(F.countDistinct("key_a").alias("seen"))
    pairs = each.select("row", "key_a", "entity", F.explode(_words(F.lower("near"))).alias("term")).distinct()
    pairs = pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"), F.countDistinct("key_a").alias("different"))
    words = docs.select(F.explode(_words(F.lower(whole_text(docs)))).alias("term"))
    used = words.groupBy("term").agg(F.count(F.lit(1)).alias("used"))
    total = entities.select("key_a").distinct().count()
    chance = F.pow(F.col("seen") / F.lit(max(1, total)), F.col("different"))
    return (
        pairs.join(seen, "entity").where((F.col("different") >= SEVERAL) | (chance <= MAX_CHANCE))
        .join(used, "term").where(F.log2(F.col("used") / F.col("together")) <= MAX_DOUBT_BITS)
        .select("term").distinct()
    )


def _term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(key_a, key_b, terms) for each text that holds a disclosing word, with all places of such words."""
    text = whole_text(docs)
    words = docs.select(text.alias("text"), F.explode(_words(text)).alias("word"))
    # Hashes of the terms are small enough for every task; the terms themselves settle which words are meant.
    hashes = terms.select(F.xxhash64("term").alias("hash")).distinct()
    held = words.join(F.broadcast(hashes), F.xxhash64(F.lower("word")) == F.col("hash"), "left_semi")
    edge = r"[^\x20\x09-\x0D\p{Punct}]"
    quoted = F.concat(F.lit(rf"(?<!{edge})\Q"), "word", F.lit(rf"\E(?!{edge})"))
    parts = F.split("text", quoted, -1)
    key_a, key_b = row_key(F.col("text"))
    # Pinned, since the optimizer would copy these expressions into each other many times over.
    held = pin(held.select(key_a.alias("key_a"), key_b.alias("key_b"), "word", parts.alias("parts")))
    placed = held.select(
        "key_a", "key_b", F.lower("word").alias("term"),
        _located(F.array_repeat("word", F.size("parts") - 1), F.col("parts")).alias("places"),
    )
    spans = pin(placed).join(terms, "term").select("key_a", "key_b", F.explode("places").alias("p"))
    span = F.struct(F.col("p.start").alias("start"), F.lit(KINDS.index("term")).alias("kind"), F.col("p.end").alias("end"))
    return spans.groupBy("key_a", "key_b").agg(F.collect_set(span).alias("terms"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per document; spans has start, kind (its number in KINDS) and end, in this order.

    Places are counted in code points, ends are exclusive. Null texts count as
    empty and give no spans. One row per input row, repeated rows too.
    """
    entities = pin(_entities(docs))
    terms = _term_spans(docs, pin(disclosing_terms(docs, entities)))
    base = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["end"].alias("end")))
    spans = F.array_sort(F.concat(base, F.coalesce("terms", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return entities.join(terms, ["key_a", "key_b"], "left").select("doc_id", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with entities generalised to their kind and disclosing words removed."""
    labels = F.array(*(F.lit(f"[{kind}]" if kind != "term" else "") for kind in KINDS))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, span: Column) -> Column:
        new = F.concat(s["out"], text.substr(s["at"] + 1, span["start"] - s["at"]), F.get(labels, span["kind"]))
        inside = span["start"] < s["at"]  # overlaps what was replaced already
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(inside, s["out"]).otherwise(new).alias("out"))

    return F.aggregate(spans, state, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in all stored documents."""
    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    return personal_spans(documents(spark, root)).select(
        "doc_id",
        *(
            _count(order).alias(f"n_{kind}")
            for order, kind in enumerate(KINDS)
        ),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
