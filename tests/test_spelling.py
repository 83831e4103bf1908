"""Tests for fuzzy grouping of city names. All names and typos are synthetic."""

import random
import unicodedata
from collections import Counter
from itertools import combinations

from stormledger.operators.components import connected_components
from stormledger.plans.cleaning.upkeep import city_spelling_groups
from stormledger.plans.tables import STATE
from tests.compare import assert_rows


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_groups(cities):
    counts = Counter(
        (state, unicodedata.normalize("NFC", city).upper().strip(" "))
        for state, city in cities
        if state is not None and city and city.strip(" ")
    )
    group_by_name = {name: {name} for name in counts}
    for a, b in combinations(counts, 2):
        if (
            a[0] == b[0]
            and min(len(a[1]), len(b[1])) >= 5
            and is_one_edit_apart(a[1], b[1])
        ):
            merged = group_by_name[a] | group_by_name[b]
            group_by_name.update(dict.fromkeys(merged, merged))
    return [
        (
            *name,
            min(group, key=lambda x: (-counts[x], x))[1],
            counts[name],
            sum(counts[x] for x in group),
        )
        for name, group in group_by_name.items()
    ]


def test_groups_match_brute_force_reference(spark, folder_of, any_size):
    rng = random.Random(11)
    cities = [
        (rng.choice("XY"), "".join(rng.choices("ABC", k=rng.randint(4, 7))))
        for _ in range(160)
    ]
    long_prefix = "PAST THE OLD MILL " * 40
    edge_cases = [
        " peñas ",
        "PEN\u0303AS",
        "PENAS",
        "PENSA",
        "PENA",
        "\U0001d400LAND",
        "ZLAND",
        "",
        "  ",
        None,
    ]
    edge_cases += [
        long_prefix + "LEFT",
        long_prefix + "LIFT",
        long_prefix + "LOFTS",
        long_prefix[1:] + "LEFT",
    ]
    cities += [*(("X", city) for city in edge_cases), ("Y", "PENAS"), (None, "PENAS")]
    folder = folder_of(
        registrations=[{STATE: state, "damaged_city": city} for state, city in cities]
    )
    assert_rows(city_spelling_groups(spark, folder), brute_force_groups(cities))


def test_null_cities_produce_no_groups(spark, folder_of):
    assert city_spelling_groups(
        spark, folder_of(registrations=[{STATE: "X"}])
    ).isEmpty()


def test_long_chain_forms_one_connected_component(table):
    nodes = random.Random(2).sample(range(100), 100)
    components = connected_components(
        table("a long, b long", *zip(nodes, nodes[1:]), (201, 200), (300, 300)),
        "a",
        "b",
    )
    assert_rows(components, [*((node, 0) for node in range(1, 100)), (201, 200)])
