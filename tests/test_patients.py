"""The register of people, on records made up for the tests."""

import datetime
import itertools
import random

from mirante.plans import patients

AT = datetime.datetime(2024, 1, 1)


def test_records_are_linked_by_number_then_by_name(spark):
    rows = [
        ("visit", "1", "11122233344", "ANA|1990-01-01", AT), ("episode", "2", None, "ANA|1990-01-01", AT + datetime.timedelta(1)),
        ("lab_request", "3", "11122233344", None, None), ("visit", "4", None, "EVA|1980-01-01", AT), ("visit", "5", None, None, AT),
        ("visit", "6", "1", "IVO|1970-01-01", AT), ("visit", "7", "2", "IVO|1970-01-01", AT), ("episode", "8", None, "IVO|1970-01-01", AT),
    ]
    links = patients.link_records(spark.createDataFrame(rows, "kind string, record_id string, cpf string, name_key string, contact timestamp_ntz"))
    assert {r.record_id for r in links.collect()} == {"1", "2", "3", "4", "6", "7"}
    people = {r.person_key: tuple(r)[1:] for r in patients.patient_registry(links).collect()}
    assert people["11122233344"] == ("11122233344", 1, 1, 1, AT, AT + datetime.timedelta(1))
    assert people["EVA|1980-01-01"] == (None, 1, 0, 0, AT, AT) and people["1"][1:4] == (1, 0, 0) and len(people) == 4


def test_keys(spark):
    rows = spark.createDataFrame([("111.222.333-44", " José  da\tSilva", "1990-01-02"), ("000.000.000-00", "Ana", "1900-01-01"), ("12", None, "1990-01-02")], "c string, n string, b string")
    found = rows.select(patients.id_number(rows.c), patients.name_key(rows.n, rows.b.cast("date"))).collect()
    assert [tuple(r) for r in found] == [("11122233344", "JOSE DA SILVA|1990-01-02"), (None, None), (None, None)]


def test_every_record_with_a_number_counts(spark, tables_dir, tmp_path):
    people = patients.patient_registry_job(spark, tables_dir, str(tmp_path / "links"))
    total = people.selectExpr("sum(visits + episodes + lab_requests)").first()[0]
    assert total == spark.read.parquet(str(tmp_path / "links")).count() >= people.count() > 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_are_all_found(spark):
    """Made-up names of 1 to 9 letters from a small alphabet, with all pairs compared."""
    rng = random.Random(5)
    rows = {(datetime.date(1990, 1, rng.randint(1, 2)), "".join(rng.choices("ABÇ ", k=rng.randint(1, 9))).strip() or "A") for _ in range(250)}
    names = spark.createDataFrame(sorted(rows), "birth date, name string")
    for most in (1, 2):
        expected = {(d, a, b, n) for (d, a), (e, b) in itertools.combinations(sorted(rows), 2) if d == e and (n := _edits(a, b)) <= most}
        found = [tuple(r) for r in patients.similar_names(names, most).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_probable_duplicates(spark):
    """Made-up people: a misspelt name, a second id number, two shared names, another birth date, a lab request."""
    rows = [("1" * 11, "ANA LIMA|1990-01-01"), ("2" * 11, "ANA LIMA|1990-01-01"), ("ANNA LIMA|1990-01-01", "ANNA LIMA|1990-01-01"),
            ("2" * 11, "ANNA LIMA|1990-01-01"), ("3" * 11, "ANA LIMA|1990-01-02"), ("4" * 11, None), ("1" * 11, "ANA LIMA|1990-01-01")]
    found = patients.duplicate_patients(spark.createDataFrame(rows, "person_key string, name_key string")).collect()
    born = datetime.date(1990, 1, 1)
    assert {tuple(r) for r in found} == {("1" * 11, "2" * 11, born, 0, 2), ("1" * 11, "ANNA LIMA|1990-01-01", born, 1, 1), ("2" * 11, "ANNA LIMA|1990-01-01", born, 0, 1)}
    assert len(found) == 3


def test_names_are_never_broadcast(spark, capsys):
    """All people's names don't fit in one process, however small their table is when compressed."""
    people = spark.createDataFrame([("1" * 11, "ANA LIMA|1990-01-01"), ("2" * 11, "ANNA LIMA|1990-01-01")], "person_key string, name_key string")
    found = patients.duplicate_patients(people)
    found.explain()
    assert found.count() == 1 and "Broadcast" not in capsys.readouterr().out
