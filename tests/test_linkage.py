"""Record linkage on people made up for the test, with missing values, a shared placeholder and strangers."""

from __future__ import annotations

import random

from safemart.operators.linkage import FIELDS, link_records, match_probabilities


def _people(n: int, seed: int) -> list[dict]:
    draw = random.Random(seed)

    def word(k):
        return "".join(draw.choices("abcdefghiklmnoprstuw", k=k))

    people = []
    for i in range(n):
        first, last = word(6), word(7)
        people.append({
            "record": f"r{i}", "member_name": f"{first} {last}".title(), "email": f"{first}.{last}{draw.randint(1, 999)}@mail.example",
            "ssn": f"9{draw.randint(0, 99):02}-{draw.randint(10, 99)}-{draw.randint(1000, 9999)}" if i % 4 else "000-00-0000",
            "phone": f"555-01{draw.randint(0, 99):02}", "age_group": draw.choice(["18-34", "35-44", "65+"]), "county": word(2),
            "risk_score": f"0.{draw.randint(100, 999)}", "chronic_condition": draw.choice(["None", "Asthma"])})
    return people


def test_people_are_found_in_spite_of_errors(spark):
    people = _people(400, 1)
    strangers = [p | {"record": f"x{i}"} for i, p in enumerate(_people(100, 2))]
    other = []
    for i, p in enumerate(people[:300]):
        name, email, ssn = p["member_name"], p["email"], p["ssn"]
        changed = [{"member_name": name[0] + name[2:], "phone": None}, {"ssn": ssn[:-2] + ssn[:-3:-1]}, {"email": email[1:]}, {"email": ""}][i % 4]
        other.append(p | changed | {"record": f"b{i}"})
    schema = ", ".join(f"{c} string" for c in ["record", *FIELDS])
    left, right = (spark.createDataFrame([[p[c] for c in ["record", *FIELDS]] for p in rows], schema) for rows in (people, other + strangers))
    links = {r.left_record: (r.right_record, r.match_probability) for r in link_records(left, right, "record").collect()}
    right_links = sum(links.get(f"r{i}", ("",))[0] == f"b{i}" for i in range(300))
    assert right_links >= 290 and len(links) - right_links <= 3
    assert link_records(left.limit(0), right, "record").count() == 0


def test_probabilities_follow_the_share_of_matches():
    draw = random.Random(3)
    counts, matches = {}, {}
    for _ in range(20_000):
        match = draw.random() < 0.3
        # A value is missing as often among matches as among others.
        pattern = "".join("0" if draw.random() < 0.1 else "1" if draw.random() < (0.9 if match else 0.1) else "3" for _ in FIELDS)
        counts[pattern] = counts.get(pattern, 0) + 1
        matches[pattern] = matches.get(pattern, 0) + match
    found = match_probabilities(list(counts), list(counts.values()))
    assert abs(sum(p * n for p, n in zip(found, counts.values())) / 20_000 - 0.3) < 0.02
    for p, pattern in zip(found, counts):
        if counts[pattern] > 500:
            assert abs(p - matches[pattern] / counts[pattern]) < 0.1
