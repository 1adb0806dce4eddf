"""Personal data: fixed patterns, and terms that give away whom a text is about.

Identifiers (e-mail and IP addresses, payment cards, phone numbers) are found
by pattern. Each distinct identifier is then a protected entity, and the corpus
shows which words of the same documents disclose it. With p(.) as shares of all
documents, a term's disclosure of an entity is

    PMI(entity, term) / IC(entity),
    PMI = log(p(entity, term) / (p(entity) p(term))),  IC = -log p(entity)

which is 1 for a term found with this entity only, and 0 for a term that is
independent of it. Terms from ``remove_at`` are removed, those from
``generalise_at`` replaced by a general word for their kind. A term needs
``min_contexts`` pieces of evidence for one entity, so that copies of a document
do not count as such. If it meets the entity in so many documents that differ in
their words, it is taken out of all documents, with or without the identifier.
If it only stands in so many different surroundings of the identifier, as in one
document or in edited copies, it is taken out of the documents with the entity.

Words inside e-mail addresses are not words of the text. Null texts count as
empty and have no spans; repeated rows give repeated results; ids may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.joins import broadcast_if_small
from mirante.llm.spans import SPAN_TYPE, apart, count_kind, describe, find_spans, let, no_spans, replace_spans
from mirante.session import stored
from mirante.sources.tables import read_table

# Possessive quantifiers and look-behinds keep matching linear on long runs of
# letters or digits; the matches are those of the plain patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

WORD = r"[\p{L}][\p{L}\p{N}]{2,}+"
BREAK = r"[^\p{L}\p{N}]+"
NEARBY_CHARS = 60
#: Texts that share this part of their words are copies of each other, as estimated from so many word hashes.
COPY_SHARE = 0.75
SKETCH_SIZE = 128
#: Rows with lists of spans up to this many are broadcast.
BROADCAST_TEXTS = 200_000


def identifier_spans(text: Column) -> Column:
    """Spans of all identifiers in ``text``, by kind as in ``KINDS``, then by start."""
    digits = lambda s: F.regexp_replace(s["match"], "[^0-9]", "")
    address = F.filter(
        find_spans(text, IP, "ip"), lambda s: s["match"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    )
    card = F.filter(find_spans(text, CARD, "card"), lambda s: F.call_function("luhn_check", digits(s)))
    phone = F.filter(find_spans(text, PHONE, "phone"), lambda s: F.length(digits(s)).between(8, 15))
    return F.concat(
        F.when(text.contains("@"), find_spans(text, EMAIL, "email")).otherwise(no_spans()),
        address,
        card,
        F.when(text.contains("+"), phone).otherwise(no_spans()),
    )


def nearby_terms(text: Column, span: Column, radius: int) -> Column:
    """Whole words within ``radius`` characters of ``span``, located in ``text``, and a key of the surroundings."""
    def around(begin: Column, size: Column) -> Column:
        snippet = F.substring(text, begin.cast("int") + 1, size.cast("int"))
        return let(
            snippet,
            lambda part: F.transform(
                F.filter(
                    find_spans(part, WORD, "term"),
                    lambda w: ((w["start"] > 0) | (begin == 0))
                    & ((w["end"] < F.length(part)) | (begin + size >= F.length(text)) | (begin + size == span["start"])),
                ),
                lambda w: F.struct(
                    F.lower(w["match"]).alias("term"), (w["start"] + begin).alias("start"), (w["end"] + begin).alias("end"), w["match"].alias("match")
                ),
            ),
        )

    before = let(F.greatest(span["start"] - radius, F.lit(0)), lambda b: around(b, span["start"] - b))
    after = around(span["end"], F.lit(radius).cast("bigint"))
    return F.struct(
        F.lower(span["match"]).alias("entity"),
        F.concat(before, after).alias("terms"),
        F.xxhash64(F.substring(text, F.greatest(span["start"] - radius, F.lit(0)).cast("int") + 1, F.lit(2 * radius))).alias("context"),
    )


def words(text: Column) -> Column:
    """The distinct words of ``text``, as they are written, without those in e-mail addresses."""
    spoken = F.when(text.contains("@"), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_distinct(F.split(spoken, BREAK))


def said_terms(text: Column) -> Column:
    """The distinct words of ``text`` in lower case."""
    return F.array_distinct(F.transform(words(text), F.lower))


def document_counts(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` occurs, over the whole corpus."""
    said = docs.select(F.explode(said_terms(F.col(text))).alias("term"))
    return said.join(broadcast_if_small(terms), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term"))


def likeness(one: Column, other: Column) -> Column:
    """The share of words that two texts have in common, from the smallest hashes of their words."""
    both = F.slice(F.array_sort(F.array_union(one, other)), 1, SKETCH_SIZE)
    return F.size(F.array_intersect(both, F.array_intersect(one, other))) / F.size(both)


def in_unlike_texts(met: DataFrame, sketches: DataFrame, min_texts: int) -> DataFrame:
    """The pairs of ``entity`` and ``term`` that meet in ``min_texts`` texts of which none is a copy of another."""
    met = met.select("entity", "term", "key")
    for _ in range(min_texts - 1):
        met = met.join(met.groupBy("entity", "term").agg(F.min("key").alias("first")), ["entity", "term"])
        unlike = (
            met.select("key", "first").distinct()
            .join(sketches, "key")
            .join(sketches.select(F.col("key").alias("first"), F.col("sketch").alias("first_sketch")), "first")
            .where(likeness(F.col("sketch"), F.col("first_sketch")) < COPY_SHARE)
            .select("key", "first")
        )
        met = stored(met.join(unlike, ["key", "first"], "left_semi").drop("first"), "unlike-texts")
    return met.select("entity", "term").distinct()


def disclosing_terms(
    docs: DataFrame, mentions: DataFrame, remove_at: float, generalise_at: float, min_contexts: int
) -> tuple[DataFrame, DataFrame]:
    """Terms to take out of all texts (``term``, ``kind``), and those of single texts (``key``, ``term``, ``kind``).

    ``docs`` has ``key`` and ``text``; ``mentions`` one row for each identifier in each distinct text.
    """
    least = min(generalise_at, remove_at)
    n_docs = float(max(docs.count(), 1))
    links = mentions.groupBy("key", "entity").agg(F.first("copies").alias("copies"), F.countDistinct("context").alias("places"))
    entities = links.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.sum("places").alias("places"))
    entities = entities.where((F.col("places") >= min_contexts) & (F.col("n_entity") < n_docs)).drop("places")
    links = stored(links.drop("places").join(entities, "entity"), "entities")

    keys = broadcast_if_small(stored(links.select("key").distinct(), "entity-texts"))
    texts = docs.join(keys, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    texts = texts.select("key", F.filter(said_terms(F.col("text")), lambda w: w.rlike(rf"^{WORD}")).alias("terms"))
    hashes = F.array_sort(F.transform("terms", lambda w: F.xxhash64(w)))
    texts = stored(texts.select("key", "terms", F.slice(hashes, 1, SKETCH_SIZE).alias("sketch")), "entity-words")
    said = texts.select("key", F.explode("terms").alias("term"))
    counts = stored(document_counts(docs, "text", stored(said.select("term").distinct(), "terms")), "term-counts")

    # As p(entity, term) <= p(entity), more frequent terms cannot reach the least disclosure.
    rare = F.col("n_term") <= 1.000001 * n_docs * F.pow(F.col("n_entity") / n_docs, F.lit(least))
    met = stored(said.join(broadcast_if_small(counts), "term").join(broadcast_if_small(links), "key").where(rare), "entity-terms")
    share = F.col("n_entity") / n_docs
    disclosure = F.log(F.col("n_both") / (share * F.col("n_term"))) / -F.log(share)
    pairs = met.groupBy("entity", "term", "n_entity", "n_term").agg(F.sum("copies").alias("n_both"))
    pairs = stored(pairs.select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= least), "disclosing")

    close = mentions.select("entity", "context", F.explode("terms.term").alias("term")).groupBy("entity", "term").agg(F.countDistinct("context").alias("contexts"))
    unlike = in_unlike_texts(met.join(broadcast_if_small(pairs), ["entity", "term"], "left_semi"), texts.select("key", "sketch"), min_contexts)
    kind = F.when(F.max("disclosure") >= remove_at, "removed_term").otherwise("general_term").alias("kind")
    everywhere = pairs.join(unlike, ["entity", "term"], "left_semi").groupBy("term").agg(kind)
    close = pairs.join(close.where(F.col("contexts") >= min_contexts), ["entity", "term"], "left_semi")
    return everywhere, met.select("key", "entity", "term").join(broadcast_if_small(stored(close, "close-terms")), ["entity", "term"]).groupBy("key", "term").agg(kind)


def locate_terms(docs: DataFrame, everywhere: DataFrame, single: DataFrame) -> DataFrame:
    """The spans of terms, as from ``disclosing_terms``, in each distinct text that has any, by its ``key``."""
    said = docs.select("key", F.explode(said_terms(F.col("text"))).alias("term")).join(broadcast_if_small(everywhere), "term")
    named = said.select("key", "term", "kind").union(single.select("key", "term", "kind")).groupBy("key", "term").agg(F.max("kind").alias("kind"))
    named = stored(named.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds")), "named")
    texts = docs.join(broadcast_if_small(named.select("key")), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")).join(named, "key")
    written = F.filter(words(F.col("text")), lambda w: F.map_contains_key(F.col("kinds"), F.lower(w)))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(written, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return texts.select(
        "key",
        F.transform(
            find_spans(F.col("text"), whole, "term"),
            lambda s: F.struct(F.element_at(F.col("kinds"), F.lower(s["match"])).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")),
        ).cast(SPAN_TYPE).alias("terms"),
    )


def personal_spans(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    remove_at: float = 0.9,
    generalise_at: float = 0.7,
    min_contexts: int = 2,
    radius: int = NEARBY_CHARS,
) -> DataFrame:
    """One row per document: its id, its identifiers as ``base`` and its disclosing terms as ``terms`` (both spans)."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    found = docs.select("doc_id", "key", "text", identifier_spans(F.col("text")).alias("base"))
    found = stored(
        found.select(
            "doc_id",
            "key",
            "base",
            F.when(F.size("base") > 0, F.transform("base", lambda s: nearby_terms(F.col("text"), s, radius))).alias("near"),
        ),
        "identifiers",
    )
    near = found.where(F.col("near").isNotNull()).groupBy("key").agg(F.count("*").alias("copies"), F.first("near").alias("near"))
    mentions = stored(near.select("key", "copies", F.explode("near").alias("n")).select("key", "copies", "n.*"), "mentions")
    docs = docs.select("key", "text")
    everywhere, single = disclosing_terms(docs, mentions, remove_at, generalise_at, min_contexts)
    spans = stored(locate_terms(docs, stored(everywhere, "disclosing-terms"), single), "term-spans")
    return found.select("doc_id", "key", "base").join(broadcast_if_small(spans, BROADCAST_TEXTS), "key", "left").select(
        "doc_id",
        "base",
        apart(F.coalesce("terms", no_spans()), F.col("base")).alias("terms"),
    )


def sanitise(text: Column, base: Column, terms: Column) -> Column:
    """``text`` with identifiers replaced by their kind, and disclosing terms removed or generalised."""
    def label(span: Column) -> Column:
        general = F.when(span["match"].rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        return F.when(span["kind"] == "removed_term", "").when(span["kind"] == "general_term", general).otherwise(
            F.concat(F.lit("["), span["kind"], F.lit("]"))
        )

    return replace_spans(F.coalesce(text, F.lit("")), F.concat(base, terms), label)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the identifiers, and all spans."""
    found = personal_spans(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(F.concat("base", "terms")).alias("spans"),
    )
