"""People behind several accounts, against a comparison of all records."""

from __future__ import annotations

import random
import re

from boxoffice.operators.spelling import similar_pairs
from boxoffice.plans.people import same_people, same_person_members


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_pairs_match_a_comparison_of_all_texts(spark):
    random.seed(4)
    words = {"", "a", "ab", "ba", "müller", "muller", "mulle"} | {"".join(random.choices("abc", k=random.randint(0, 9))) for _ in range(150)}
    rows = [(g, w) for g in (1, 2) for w in words if g == 1 or len(w) > 4] + [(3, "alone")]
    found = similar_pairs(spark.createDataFrame(rows, "g int, w string"), ["g"], "w").collect()
    expected = {(g, max(a, b), min(a, b)) for g, a in rows for h, b in rows if g == h and a < b and edits(a, b) <= 2}
    assert {(r["g"], max(r["w"], r["other"]), min(r["w"], r["other"])) for r in found} == expected and len(found) == len(expected)


def brute_force(records):
    """``node: smallest node of the same person`` by comparing every two records."""
    plain = lambda s: " ".join((s or "").lower().split()) or None
    rows = [(n, plain(name), plain(email), re.sub("[^0-9]", "", phone or "") or None) for n, name, email, phone in records]
    person = {n: n for n, *_ in rows}

    def root(n):
        while person[n] != n:
            n = person[n]
        return n

    for i, (a, name, email, phone) in enumerate(rows):
        for b, other, mail, number in rows[:i]:
            same = (email is not None and email == mail) + (phone is not None and phone == number)
            if same == 2 or same == 1 and name and other and abs(len(name) - len(other)) < 3 and edits(name, other) <= 2:
                low, high = sorted((root(a), root(b)))
                person[high] = low
    return {n: root(n) for n in person}


def as_people(df):
    return {(r["source"], r["id"]): (r["person_source"], r["person_id"]) for r in df.collect()}


def test_people_match_a_comparison_of_all_records(spark):
    random.seed(5)
    first, last = ["Ann", "Anne", "Bob", "Łucja", None], ["Lee", "Leigh", "Smith", None]
    mails = ["a@x.example", "B@x.example", " b@x.example", None]  # made-up people for this test
    phones = ["(555) 010-0000", "5550100000", "555.010.0001", "n/a", None]
    members = [(n % 40, *map(random.choice, (first, last, mails, phones))) for n in range(45)]
    accounts = [(n % 40, f" {random.choice(first)}  {random.choice(last)}".upper() if n % 9 else None, *map(random.choice, (mails, phones))) for n in range(45)]
    members += [(100 + n, "Solo", str(n) * 9, f"{n}@y.example", None) for n in range(5)]
    found = same_people(spark.createDataFrame(members, "userid long, firstname string, lastname string, email string, phone string"),
                        spark.createDataFrame(accounts, "accountid long, fullname string, email string, phone string"))
    records = [(("member", i), " ".join(filter(None, (a, b))), e, p) for i, a, b, e, p in members]
    records += [(("partner", i), n, e, p) for i, n, e, p in accounts]
    assert as_people(found) == brute_force(records)


def test_people_of_the_whole_tables(spark, sf001):
    members = spark.read.parquet(f"{sf001}/members.parquet").collect()
    accounts = spark.read.parquet(f"{sf001}/partner_accounts.parquet").collect()
    records = [(("member", r.userid), " ".join(filter(None, (r.firstname, r.lastname))), r.email, r.phone) for r in members]
    records += [(("partner", r.accountid), r.fullname, r.email, r.phone) for r in accounts]
    found = as_people(same_person_members(spark, sf001))
    assert found == brute_force(records) and len({*found.values()}) < len(found)
