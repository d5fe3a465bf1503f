"""Base pairs against their definition, and with their reactivities."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rnaspark.operators import base_pairs as bp

CLASSES = {1: "()", 2: "{}", 3: "[]", 4: "<>", 5: "Aa", 6: "Bb"}


def by_definition(structure):
    pairs = []
    for code, (opening, closing) in CLASSES.items():
        taken = set()
        mine = []
        for j, symbol in enumerate(structure, start=1):
            free = [i for i in range(1, j) if structure[i - 1] == opening and i not in taken]
            if symbol == closing and free:
                taken.add(free[-1])
                mine.append((free[-1], j))
        pairs += [(i, j, code, 1 + sum(a < i and j < b for a, b in mine)) for i, j in mine]
    return sorted(pairs)


def test_pairs_equal_their_definition():
    rng = random.Random(6)
    for _ in range(500):
        structure = "".join(rng.choices(".()[]{}<>AaBbx", k=rng.randrange(60)))
        assert bp.match_pairs(structure) == by_definition(structure), structure


def test_pairs_with_reactivities(spark):
    joined = spark.createDataFrame(
        [("x", "DMS_MaP", "AC" + "G" * 26, "(.)" + "." * 24 + "[]", [-1.0, None, 0.5, *[1.0] * 25]), ("short", "DMS_MaP", "ACG", "(.)", [1.0] * 3),
         ("none", "DMS_MaP", "A" * 30, "." * 30, [1.0] * 30)],
        "sequence_id string, experiment_type string, sequence string, hotknots string, reactivity array<float>")
    # The bracket that closes past the end of the sequence pairs with nothing.
    assert [tuple(r) for r in bp.base_pairs(joined).collect()] == [("x", "DMS_MaP", 1, 3, 1, 1, "AG", 0.0, 0.5)]


def test_no_place_is_in_two_pairs(spark, odd_dir):
    from rnaspark.plans.preparation import base_pairs

    places = base_pairs(spark, odd_dir).select("sequence_id", "experiment_type", F.explode(F.array("position", "partner")).alias("place"))
    assert places.count() == places.distinct().count() > 0
