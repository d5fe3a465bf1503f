"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form. Other words can reveal them
too: a name that hardly ever occurs but beside one mail address stands for it.
The corpus shows which: what a word tells about an entity is their pointwise
mutual information, and at the entity's whole information content the word
discloses it fully. Words above a first threshold are generalised, above a
second one removed. Everything is DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnaspark.session import materialize

LOCAL = "A-Za-z0-9._%+-"
#: A term is a run of letters. Letters inside mail addresses are not terms.
TERM = r"\p{L}{3,}+"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = lambda d: F.translate(d, string.digits, "0246813579")
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_card(hit: Column) -> Column:
    digits = _digits(hit)
    return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """A kind of entity: its pattern, a character or pattern that texts with one
    must hold, and which matches count. Patterns never step back into a run
    that failed, so their time is linear in the text."""
    name: str
    pattern: str
    needs: str
    counts: Callable[[Column], Column]


# A match may begin at the start of a run, or where the match before it ended.
KINDS = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda hit: F.lit(True)),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda hit: F.length(_digits(hit)).between(10, 15)),
)
EMAIL = KINDS[0].pattern
SPAN = "array<struct<start: long, rank: int, end: long, kind: string>>"


def all_matches(text: Column, pattern: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(0))


def running_sums(values: Column, last: Column) -> Column:
    """Sums of an array's entries up to each of them, by doubling: in each step
    an entry takes in the sum that ends 1, 2, 4, ... places before it. ``last``
    is the last index, from 0."""
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.greatest(last, F.lit(1)))).cast("int")),
                        lambda s: F.pow(F.lit(2), s).cast("int"))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda v, i: v + F.coalesce(F.get(sums, i - step), F.lit(0).cast("long"))))


def place_matches(text: Column, pattern: Column | str, hits: Column) -> Column:
    """The matches ``hits`` of a pattern with ``start`` and ``end`` in code points.

    Spark gives matches without their places; those follow from the lengths of
    the matches and of the texts between them."""
    sizes = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: (
        F.char_length(gap) + F.coalesce(F.char_length(hit), F.lit(0))).cast("long"))
    return F.zip_with(F.slice(running_sums(sizes, F.size(hits)), 1, F.size(hits)), hits, lambda end, hit: F.struct(
        (end - F.char_length(hit)).alias("start"), end.alias("end"), hit.alias("hit")))


def with_hits(docs: DataFrame) -> DataFrame:
    """Adds ``hits``, a struct of each kind's matches in the column ``text``."""
    text = F.col("text")
    return docs.withColumn("hits", F.struct(*[
        F.when(text.contains(k.needs), all_matches(text, k.pattern)).otherwise(F.array().cast("array<string>")).alias(k.name)
        for k in KINDS]))


def entity_spans(kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Spans of the entities in ``text`` that count, from its ``hits``."""
    found = []
    for rank, kind in enumerate(kinds):
        hits = F.col(f"hits.{kind.name}")
        placed = F.filter(place_matches(F.col("text"), kind.pattern, hits), lambda m: kind.counts(m["hit"]))
        spans = F.transform(placed, lambda m: F.struct(
            m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind.name).alias("kind")))
        found.append(F.when(F.size(hits) > 0, spans).otherwise(F.array()).cast(SPAN))
    return F.concat(*found)


def terms_of(text: Column) -> Column:
    """Different terms of a text, A-Z lower-cased."""
    plain = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(all_matches(F.translate(plain, string.ascii_uppercase, string.ascii_lowercase), TERM))


def entity_contexts(reach: int) -> Column:
    """Each entity of ``text`` that counts with the text around it: ``entity`` and
    ``context``, whole words within ``reach`` characters before and after."""
    cut = lambda part, edge, kept: F.when(F.char_length(part) > reach, F.regexp_replace(kept, edge, "")).otherwise(part)
    before = lambda gap: cut(gap, r"^\S+", F.right(gap, F.lit(reach)))
    after = lambda gap: cut(gap, r"\S+$", F.left(gap, F.lit(reach)))
    found = []
    for kind in KINDS:
        hits, gaps = F.col(f"hits.{kind.name}"), F.split(F.col("text"), kind.pattern, -1)
        around = F.zip_with(F.transform(gaps, before), F.transform(F.slice(gaps, 2, 2**31 - 1), after),
                            lambda a, b: F.concat_ws(" ", a, b))
        same = (lambda hit: F.lower(hit)) if kind.name == "email" else (lambda hit: F.regexp_replace(hit, r"[\x20()-]", ""))
        pairs = F.zip_with(around, hits, lambda context, hit: F.struct(
            F.when(kind.counts(hit), F.concat(F.lit(kind.name + ":"), same(hit))).alias("entity"), context.alias("context")))
        found.append(F.when(F.size(hits) > 0, F.filter(pairs, lambda p: p["entity"].isNotNull()))
                     .otherwise(F.array()).cast("array<struct<entity: string, context: string>>"))
    return F.concat(*found)


def disclosing_terms(docs: DataFrame, reach: int = 100, least_contexts: int = 3, generalise: float = 0.9,
                     remove: float = 0.98) -> DataFrame:
    """Terms that give entities away: ``term``, ``disclosure`` and ``removed``.

    Disclosure is the mutual information of a term and an entity within
    ``reach`` characters of each other, over the entity's information content;
    documents are the events. It is 1 if the term never occurs without the
    entity. Only terms found beside an entity in ``least_contexts`` different
    contexts count, so repeated texts prove nothing.
    """
    spark = docs.sparkSession
    near = materialize(spark, with_hits(docs.select("text")).select(
        F.monotonically_increasing_id().alias("row_id"), F.explode(entity_contexts(reach)).alias("e")).select(
        "row_id", "e.entity", "e.context"), "entity-contexts")
    entities = near.select("row_id", "entity").distinct().groupBy("entity").agg(F.count("*").alias("entity_docs"))
    # One row for each document, entity and term; then the documents and contexts of each pair.
    pairs = (near.select("row_id", "entity", F.xxhash64("context").alias("context_hash"), F.explode(terms_of(F.col("context"))).alias("term"))
             .groupBy("entity", "term", "row_id").agg(F.min("context_hash").alias("context_hash"))
             .groupBy("entity", "term", "context_hash").agg(F.count("*").alias("docs"))
             .groupBy("entity", "term").agg(F.sum("docs").alias("pair_docs"), F.count("*").alias("contexts"))
             .where(F.col("contexts") >= least_contexts))
    pairs = materialize(spark, pairs.join(entities, "entity"), "entity-terms")
    # The counts of all terms are partial sums before they move; only then are they joined.
    counts = docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs"))
    total = docs.count()
    disclosure = 1 - F.try_divide(F.ln(F.col("term_docs") / F.col("pair_docs")), F.ln(F.lit(total) / F.col("entity_docs")))
    return (counts.join(pairs, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
            .where(F.col("disclosure") >= generalise).withColumn("removed", F.col("disclosure") >= remove))


def find_personal_data(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), **thresholds: float) -> DataFrame:
    """Every document with ``text`` and ``spans``: ``start``, ``end`` (code points,
    end exclusive), ``kind`` (email, ip, card, phone, general or removed, the
    last two for disclosing terms) and ``rank`` (the kind's place in that list),
    by start, then rank. ``thresholds`` are those of ``disclosing_terms``.

    Null texts are empty and have no spans. Repeated rows each get their own
    result. Other columns than those to ``carry`` are ignored; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*carry, F.coalesce("text", F.lit("")).alias("text"))
    terms = materialize(spark, disclosing_terms(docs, **thresholds), "disclosing-terms")
    # Texts that hold such terms, by hash. Stored, so the planner knows how small it is before it joins whole texts.
    text_hash = F.xxhash64("text")
    held = materialize(spark, docs.select(text_hash.alias("text_hash"), F.explode(terms_of(F.col("text"))).alias("term"))
                       .join(terms, "term").groupBy("text_hash").agg(
                           F.collect_set("term").alias("terms"), F.collect_set(F.when(F.col("removed"), F.col("term"))).alias("removed")),
                       "texts-with-terms")
    listed = F.concat(F.lit(EMAIL + r"|(?<!\p{L})(?i:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    joined = (docs.withColumn("text_hash", text_hash).join(held, "text_hash", "left")
              .withColumn("listed", F.when(F.col("terms").isNotNull(), listed))
              .withColumn("near", F.when(F.col("terms").isNotNull(), all_matches(F.col("text"), F.col("listed")))))
    plain = lambda hit: F.translate(hit, string.ascii_uppercase, string.ascii_lowercase)
    general = F.transform(
        F.filter(place_matches(F.col("text"), F.col("listed"), F.col("near")), lambda m: ~m["hit"].contains("@")),
        lambda m: F.struct(m["start"], F.when(F.array_contains("removed", plain(m["hit"])), len(KINDS) + 1).otherwise(len(KINDS)).alias("rank"),
                           m["end"], F.when(F.array_contains("removed", plain(m["hit"])), "removed").otherwise("general").alias("kind")))
    general = F.when(F.size("near") > 0, general).otherwise(F.array()).cast(SPAN)
    return with_hits(joined).select(*carry, "text", F.sort_array(F.concat(entity_spans(), general)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with entities and general terms replaced by their kind in
    brackets, and removed terms left out. Of overlapping spans the first counts."""
    mark = lambda s: F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    step = lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), mark(s)).alias("text"),
        s["end"].alias("at")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))
