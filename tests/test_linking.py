"""Patient linking and connected components against plain versions.

The patients below are made up for the test.
"""

from __future__ import annotations

import datetime
import random

import pytest

from carelake.operators.components import connected_components
from carelake.operators.linking import link_patients

PATIENTS = "patient_id long, first_name string, last_name string, date_of_birth date"
BORN = [datetime.date(1970, 1, 1), datetime.date(1980, 2, 2), None]


def components(nodes, links):
    least = {n: n for n in nodes}

    def find(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        least[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def similar(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected_people(rows):
    kept = [(i, (f + l).lower().replace(" ", "") if f is not None and l is not None else None, d) for i, f, l, d in rows if i is not None]
    links = [
        (i, j)
        for i, a, d in kept
        for j, b, e in kept
        if i == j or (d and d == e and a is not None and b is not None and similar(a, b))
    ]
    return components({i for i, *_ in kept}, links)


def linked(spark, rows):
    found = [tuple(r) for r in link_patients(spark.createDataFrame(rows, PATIENTS)).collect()]
    assert len(found) == len(dict(found))
    return dict(found)


@pytest.mark.parametrize("seed", [1])
def test_people_equal_a_comparison_of_all_pairs(spark, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(500):
        name = "".join(draw.choice("abÁ ") for _ in range(draw.randrange(1, 12)))
        cut = draw.randrange(len(name) + 1)
        # Most rows share one date of birth; some ids come back with another name.
        rows.append((draw.choice([None, *range(1, 600)]), name[:cut], name[cut:], draw.choice([BORN[0]] * 5 + BORN)))
    rows += rows[:20] + [(700, None, "ab", BORN[0]), (701, None, "ab", BORN[0]), (702, "", "", BORN[1]), (703, "", "a", BORN[1]), (704, "x" * 300, "", BORN[0]), (705, "x" * 299, "", BORN[0])]
    assert linked(spark, rows) == expected_people(rows)


def test_one_edit_links_and_two_do_not(spark):
    names = ["carla moss", "carlamoss", "carlamos", "carlamott", "karlamoss", "acrlamoss"]
    rows = [(i, n, "", BORN[0]) for i, n in enumerate(names)]
    assert linked(spark, rows) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 0, 5: 5}


def test_no_patients_no_people(spark):
    assert linked(spark, []) == {}


def test_components_with_long_chains_and_crowded_nodes(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(5000, n) for n in range(1000, 1400)] + [(1, n) for n in range(2000, 2400)]
    links += [(7, 7), (8, 9), (9, 8), (8, 8)]
    random.Random(3).shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(components({n for link in links for n in link}, links).items())
