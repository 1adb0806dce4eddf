"""One register of people over hospital visits, incident episodes and lab requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.text import clean_text, fold_accents
from mirante.plans.hospital import summarize_versions, visit_records
from mirante.plans.incidents import episodes
from mirante.plans.lab import lab_batches, requests
from mirante.session import scratch_path, stored

UNKNOWN_BIRTH = "1900-01-01"


def id_number(cpf: Column) -> Column:
    """The eleven digits of an id number, else null; all zeros stand for an unknown one."""
    digits = F.regexp_replace(cpf, r"[^0-9]", "")
    return F.when(digits.rlike("^[0-9]{11}$") & (digits != "0" * 11), digits)


def name_key(name: Column, birth: Column) -> Column:
    """Name without accents in upper case, with the birth date; null if either is unknown."""
    known = F.when(birth != F.lit(UNKNOWN_BIRTH).cast("date"), F.date_format(birth, "yyyy-MM-dd"))
    return F.concat(F.upper(fold_accents(clean_text(name))), F.lit("|"), known)


def named_records(visits: DataFrame, ep: DataFrame) -> DataFrame:
    """``kind``, ``record_id``, ``cpf``, ``name_key`` and ``contact`` of current visits and episodes."""
    return (
        visits.select(
            F.lit("visit").alias("kind"), F.concat_ws("|", "cnes", "id").alias("record_id"), id_number(F.col("paciente_cpf")).alias("cpf"),
            name_key(F.col("paciente_nome"), F.col("data_nascimento")).alias("name_key"), F.col("created_at").alias("contact"))
        .union(ep.select(
            F.lit("episode"), F.col("episodio_id").cast("string"), id_number(F.col("paciente.cpf")),
            name_key(F.col("paciente.nome"), F.col("paciente.data_nascimento")), "entrada_datahora"))
    )


def patient_records(visits: DataFrame, ep: DataFrame, lab_requests: DataFrame) -> DataFrame:
    """``named_records`` and distinct lab requests, which have no names."""
    return named_records(visits, ep).union(lab_requests.select("request_id", "paciente_cpf").dropDuplicates(["request_id"]).select(
        F.lit("lab_request"), "request_id", id_number(F.col("paciente_cpf")), F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")))


def link_records(records: DataFrame) -> DataFrame:
    """``records`` that belong to somebody, with their ``person_key`` and the person's ``cpf``.

    A record without an id number takes the only one known for its name key. If there is none, the name key
    stands for the person; if there are several, the record belongs to nobody.
    """
    known = records.where("cpf is not null and name_key is not null").groupBy("name_key").agg(F.min("cpf").alias("least"), F.max("cpf").alias("greatest"))
    numbered = records.where("cpf is not null").withColumn("person_key", F.col("cpf"))
    named = records.where("cpf is null and name_key is not null").drop("cpf").join(known.hint("merge"), "name_key", "left").where("least is null or least = greatest")
    return numbered.unionByName(named.withColumnRenamed("least", "cpf").drop("greatest").withColumn("person_key", F.coalesce("cpf", "name_key")))


def patient_registry(links: DataFrame) -> DataFrame:
    """One row per person: records of each kind, and the first and last contact."""
    count = lambda kind: F.count_if(F.col("kind") == kind)
    return links.groupBy("person_key").agg(
        F.max("cpf").alias("cpf"), count("visit").alias("visits"), count("episode").alias("episodes"), count("lab_request").alias("lab_requests"),
        F.min("contact").alias("first_contact"), F.max("contact").alias("last_contact"),
    )


def patient_registry_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the link from each record to its person, and return the register of people."""
    records = patient_records(summarize_versions(visit_records(spark, tables_dir)), episodes(spark, tables_dir), requests(lab_batches(spark, tables_dir)))
    path = path or scratch_path(spark, "patient_links")
    link_records(records).write.mode("overwrite").parquet(path)
    return patient_registry(spark.read.parquet(path))


# ---------------------------------------------------------------- probable duplicates


def _name_keys(name: Column, max_edits: int) -> Column:
    """Hashes of pieces of ``name``; names at most ``max_edits`` edits apart share one.

    If a name is cut into one piece more than there are edits, one stays whole: some i-th piece (from 0) has at most
    i edits before it and the others after it. Counted from the nearer end, it moves by no more than the edits there,
    and pieces have that much room. Their size comes from the length of the shorter name, which may be this or
    another one; most lengths in question give the same size.
    """
    room = [min(i, max_edits - i) for i in range(max_edits + 1)]
    size = lambda shorter: F.greatest(F.lit(0), F.floor((F.length(name) - shorter - sum(room)) / len(room))).cast("int")
    keys = []
    for shorter in range(max_edits + 1):
        n = size(shorter)
        for i, most in enumerate(room):
            nearer = min(i, max_edits - i)
            for moved in range(most + 1):
                skipped = n * nearer + sum(room[:nearer]) + moved
                start = skipped if i == nearer else F.length(name) - skipped - n
                key = F.xxhash64(F.lit(i), F.substring(name, start + 1, n))
                keys.append(F.when(n != size(shorter - 1), key) if shorter else key)
    return F.array_compact(F.array(*keys))


def similar_names(names: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of different names (``name``, ``other``) with one ``birth`` that are at most ``max_edits`` edits apart, each pair once.

    Names meet only if they share a piece, not all that share a birth date. Both sides have several rows for each name,
    so they are merged, never broadcast.
    """
    keys = names.select("birth", "name", F.explode(_name_keys(F.col("name"), max_edits)).alias("key"))
    met = keys.alias("a").join(keys.alias("b").hint("merge"), F.expr("a.key = b.key AND a.birth = b.birth AND a.name < b.name"))
    near = met.select("a.birth", "a.name", F.col("b.name").alias("other"), F.levenshtein("a.name", "b.name", max_edits).alias("edits")).where("edits >= 0")
    return near.distinct()


def duplicate_patients(links: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of people with one birth date and names at most ``max_edits`` edits apart, for staff to review.

    ``identified`` tells how many of the two have an id number.
    """
    known = links.where("name_key IS NOT NULL").select("person_key", F.to_date(F.right("name_key", F.lit(10))).alias("birth"),
                                                       F.expr("left(name_key, length(name_key) - 11)").alias("name"))
    people = stored(known.distinct(), "people-names")
    names = people.groupBy("birth", "name").agg(F.count("*").alias("people"))
    shared = names.where("people > 1").select("birth", "name", "name", F.lit(0))
    alike = similar_names(names.select("birth", "name"), max_edits).union(shared)
    pairs = (
        alike.join(people.withColumnRenamed("person_key", "p").hint("merge"), ["birth", "name"])
        .join(people.select("birth", F.col("name").alias("other"), F.col("person_key").alias("q")).hint("merge"), ["birth", "other"])
        .where("p <> q").select(F.least("p", "q").alias("person_a"), F.greatest("p", "q").alias("person_b"), "birth", "edits")
    )
    numbered = lambda person: (~F.col(person).contains("|")).cast("int")
    return pairs.groupBy("person_a", "person_b").agg(F.min(F.struct("edits", "birth")).alias("n")).select(
        "person_a", "person_b", F.col("n.birth").alias("birth_date"), "n.edits", (numbered("person_a") + numbered("person_b")).alias("identified"))


def duplicate_patients_job(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    records = named_records(summarize_versions(visit_records(spark, tables_dir)), episodes(spark, tables_dir))
    return duplicate_patients(link_records(stored(records.select("cpf", "name_key").distinct(), "name-keys")), max_edits)
