"""Find personal data in texts: fixed formats first, then identifiers that appear in the same contexts.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
formats are the seed entities. The word before an entity is a lexical pattern.
Patterns and the identifiers they precede form a graph, which is scored in
rounds: a pattern is as reliable as the share of one kind among the identifiers
it precedes whose kind is known, an identifier as certain as its patterns make
it. Identifiers of which nothing is known hardly count against a pattern, since
they are what it is to find. Identifiers in other formats that reliable patterns
precede become known, back up further patterns, and are reported with the kind
of their pattern.

Null texts count as empty and have no spans. Repeated rows get the same spans.
Positions are code points, ends are exclusive. An empty table gives an empty
result, and other columns of the input play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, sent_to_texts, stored

KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and the look-behind keep long runs of ordinary characters
# from being tried again at every position; they match the same spans as plain ones.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Character without which a text cannot hold the kind.
MARKS = {"email": "@", "phone": "+"}
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Identifiers in any other format: 6 to 25 digits with punctuation, or a written-out at sign.
OTHER_IDENTIFIER = (
    r"(?<![^\s(\[\"'<])(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,24}|[A-Za-z0-9._%+-]{1,64}(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9.-]{2,64})(?![A-Za-z0-9])"
)
#: A pattern counts once it precedes this many different known identifiers, this purely.
LEAST_SUPPORT = 3
LEAST_PURITY = 0.8
#: What a mention of an identifier of unknown kind counts against a pattern, compared with one of another kind.
UNKNOWN_WEIGHT = 0.05
#: Form of a card or an IP address; where the kind is unknown, the check has failed, so the number is of no kind.
FAILED_FORM = r"^(?:[0-9](?:[ -]?[0-9]){15,18}|[0-9]+(?:\.[0-9]+){3})$"

_SPANS = "array<struct<start:int,stop:int,value:string,before:string>>"


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right: start, stop, value and the word before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.greatest(F.size(found), F.lit(0)))
    steps = F.zip_with(
        between,
        found,
        lambda gap, value: F.struct(
            F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"),
            F.lower(F.substring_index(F.rtrim(F.translate(gap, "\t\n\v\f\r", " " * 5)), " ", -1)).alias("before"),
        ),
    )
    return F.aggregate(
        steps,
        F.struct(F.lit(0).alias("upto"), F.array().cast(_SPANS).alias("spans")),
        lambda seen, x: F.struct(
            (seen["upto"] + x["gap"] + x["size"]).alias("upto"),
            F.concat(
                seen["spans"],
                F.array(F.struct((seen["upto"] + x["gap"]).alias("start"), (seen["upto"] + x["gap"] + x["size"]).alias("stop"), x["value"].alias("value"), x["before"].alias("before"))),
            ).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )


def passes_luhn(digits: Column) -> Column:
    """Whether a text of at most 19 digits has a valid Luhn check digit."""
    place = F.sequence(F.lit(1), F.length(digits))

    def weighed(i: Column) -> Column:
        digit = F.ascii(F.substring(digits, -i, F.lit(1))) - 48
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(place, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def seed_entities(text: Column, kind: str) -> Column:
    """Spans of one kind in its usual format; matches that fail their check are dropped."""
    spans = F.filter(located(text, PATTERNS[kind]), lambda x: _valid(kind, x["value"]))
    possible = text.contains(MARKS[kind]) if kind in MARKS else text.rlike("[0-9]")
    return F.when(possible, spans).otherwise(F.array().cast(_SPANS))


def extract_mentions(documents: DataFrame) -> DataFrame:
    """doc_id, key of id and text, seed spans per kind, and other identifier-like spans clear of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("key"),
        *[seed_entities(text, kind).alias(kind) for kind in KINDS],
        F.when(text.rlike("[0-9@]|[\\[(]at"), located(text, OTHER_IDENTIFIER)).otherwise(F.array().cast(_SPANS)).alias("other"),
    )
    seeds = F.concat(*KINDS)
    clear = F.filter("other", lambda x: ~F.exists(seeds, lambda s: (s["start"] < x["stop"]) & (x["start"] < s["stop"])))
    return found.withColumn("other", clear)


def score_patterns(mentions: DataFrame, rounds: int = 3) -> DataFrame:
    """Reliable patterns (before, kind) from mentions of (before, value, kind), kind null where unknown."""
    graph = stored(
        mentions.where("before <> ''").groupBy("before", F.xxhash64(F.lower("value")).alias("value"), "kind")
        .agg(F.count("*").alias("times"), F.bool_or(F.col("value").rlike(FAILED_FORM)).alias("failed"), F.bool_or(F.col("value").rlike("@|[\\[(]at")).alias("address"))
    )
    known = graph.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("certainty"))
    unknown = graph.where("kind is null").select("before", "value")
    times_if = lambda condition: F.sum(F.when(F.expr(f"kind is null and {condition}"), F.col("times")).otherwise(0))
    mentioned = stored(graph.groupBy("before").agg(
        F.sum("times").alias("mentions"),
        times_if("failed").alias("failed"),
        times_if("address").alias("addresses"),
        times_if("not failed and not address").alias("numbers"),
    ))
    patterns = None
    for _ in range(rounds):
        backing = graph.select("before", "value", "times").distinct().join(known, "value")
        per_kind = backing.groupBy("before", "kind").agg(F.sum(F.col("certainty") * F.col("times")).alias("certain"), F.count("*").alias("support"))
        per_word = per_kind.groupBy("before").agg(F.sum("certain").alias("settled"), F.collect_list(F.struct("kind", "certain", "support")).alias("kinds"))
        # Numbers are no e-mail addresses, and written-out addresses nothing else.
        misfits = F.when(F.col("kind") == KINDS.index("email"), F.col("numbers")).otherwise(F.col("addresses"))
        settled = F.least("mentions", F.col("settled") + F.col("failed") + misfits)
        purity = F.col("certain") / (settled + UNKNOWN_WEIGHT * (F.col("mentions") - settled))
        patterns = stored(
            per_word.join(mentioned, "before").select("*", F.inline("kinds"))
            .where((F.col("support") >= LEAST_SUPPORT) & (purity >= LEAST_PURITY / 2))
            .select("before", "kind", "support", F.least(purity, F.lit(0.99)).alias("purity"))
        )
        learned = (
            unknown.join(patterns, "before")
            .groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("purity"))))).alias("certainty"))
            .where(F.col("certainty") >= LEAST_PURITY)
        )
        known = stored(graph.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("certainty")).unionByName(learned))
    return patterns.where(F.col("purity") >= LEAST_PURITY).groupBy("before").agg(F.max_by("kind", "purity").alias("kind"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document of (doc_id, text): doc_id, key, seed spans and all spans as sorted arrays of (kind number, start, stop)."""
    mentions = stored(extract_mentions(documents))
    as_spans = lambda column, number: F.transform(column, lambda x: F.struct(F.lit(number).alias("kind"), x["start"].alias("start"), x["stop"].alias("stop")))
    seeds = F.concat(*[as_spans(kind, number) for number, kind in enumerate(KINDS)])
    single = [mentions.select("key", F.lit(number).alias("kind"), F.explode(kind).alias("x")) for number, kind in enumerate(KINDS)]
    others = mentions.select("key", F.lit(None).cast("int").alias("kind"), F.explode("other").alias("x"))
    every = others
    for part in single:
        every = every.unionByName(part)
    patterns = score_patterns(every.select("kind", "x.value", "x.before"))
    found = (
        others.drop("kind").select("key", "x.*").join(patterns, "before")
        .groupBy("key").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("found"))
    )
    spans = F.array_sort(F.concat("seeds", F.coalesce("found", F.array().cast("array<struct<kind:int,start:int,stop:int>>"))))
    return mentions.select("doc_id", "key", F.array_sort(seeds).alias("seeds")).join(found, "key", "left").select("doc_id", "key", "seeds", spans.alias("spans"))


def _count(spans: Column, number: int) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == number)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["stop"])), ",")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind in angle brackets; n_chars, if there, follows."""
    found = find_personal_data(documents.select("doc_id", "text")).where(F.size("spans") > 0).select(F.col("key").alias("_key"), "spans")
    found = sent_to_texts(found.dropDuplicates(["_key"]), F.size("spans"))
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    in_order = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["kind"].alias("kind"))))
    text = F.col("row.text")
    masked = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")),
        lambda seen, x: F.when(x["start"] < seen["upto"], F.struct(F.greatest(seen["upto"], x["stop"]).alias("upto"), seen["text"].alias("text"))).otherwise(
            F.struct(x["stop"].alias("upto"), F.concat(seen["text"], F.substring(text, seen["upto"] + 1, x["start"] - seen["upto"]), F.element_at(names, x["kind"] + 1)).alias("text"))
        ),
        lambda seen: F.concat(seen["text"], F.substring(text, seen["upto"] + 1, F.length(text))),
    )
    packed = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("_key")).join(found, "_key", "left")
    renewed = packed.withColumn("text", F.when(F.col("spans").isNotNull(), masked).otherwise(text))
    given = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(documents.dtypes).get("n_chars", "long"))}
    return renewed.select(*[given.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: counts per kind and a digest of the seed spans, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    counts = [_count(F.col("seeds"), number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("seeds")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
