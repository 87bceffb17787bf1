"""Test employer name resolution against brute-force pairwise matching. All names and typos are synthetic."""

import random
from collections import Counter
from string import ascii_lowercase

from tests.support import assert_rows, table
from townsift.models.employers import resolve_listed_employers, resolve_employers
from townsift.sources.tables import create_local_table


def create_card_dfs(spark, site_cards, feed_cards):
    """Create site and feed card DataFrames from ``(company, location)`` pairs, duplicating each feed row."""
    feed_rows = [(card_id, *card) for card_id, card in enumerate(feed_cards)]
    return create_local_table(
        spark, site_cards, "company string, location string"
    ), table(spark, "feed_cards", feed_rows * 2)


def collect_resolved_employers(spark, site_cards, feed_cards):
    return dict(
        resolve_employers(*create_card_dfs(spark, site_cards, feed_cards))
        .drop("cards")
        .collect()
    )


def generate_typos(name, alphabet):
    for pos in range(len(name) + 1):
        prefix, suffix = name[:pos], name[pos:]
        yield from (prefix + suffix[1:], prefix + suffix[1::-1] + suffix[2:])
        yield from (
            prefix + letter + suffix[offset:]
            for letter in alphabet
            for offset in (0, 1)
        )


def test_variants_resolve_to_most_frequent_spelling_and_similar_names_stay_distinct(
    spark,
):
    variants = [
        "Café Roy & Sons",
        "CAFÉ ROY AND SONS",
        "Café  Roy&Sons Ltd.",
        "café-roy & sons 🚀 Limited, Inc",
    ]
    distinct_names = ["Café Ray & Sons", "Ltd Foods", "Foods", "Zinc"]
    invalid_names = ["Ltd", "plc inc", "***", ""]
    card_dfs = create_card_dfs(
        spark,
        [
            (name, "York")
            for name in [variants[0], *variants, *distinct_names, *invalid_names, None]
        ],
        [],
    )
    expected = [(name, variants[0], 1 + (name == variants[0])) for name in variants]
    expected += [(name, name, 1) for name in distinct_names] + [
        (name, None, 1) for name in invalid_names
    ]
    assert_rows(resolve_employers(*card_dfs), expected)
    assert_rows(resolve_listed_employers(*card_dfs), [row[:2] for row in expected])


def test_typos_resolve_to_canonical_employer_without_false_matches(spark, as_if_large):
    site_cards = [("Marlow Foods", " York , North")] * 8 + [("Harlow Foods", "York")]
    typo_chain = (
        [("Marlow Fodos", "YORK")] * 3
        + [("Marlow Fodos", "Ely")]
        + [("Marlw Fodos Ltd", "Ely")] * 2
    )
    typos = [
        *typo_chain,
        ("Marlw Fodoss", "Ely"),
        ("MarlowFoods", "York"),
        ("arlow Foods", "York"),
    ]
    unmatched = [("Marlow Goods", "York")] * 5 + [
        ("Marlow Food", "Bath"),
        ("Marlow Fods", None),
        ("Amrlow Fodos", "Hull"),
    ]
    expected = {name: name for name, _ in [*site_cards, *unmatched]} | {
        name: "Marlow Foods" for name, _ in typos
    }
    assert (
        collect_resolved_employers(
            spark, site_cards, [*typos, *unmatched, (None, "York")]
        )
        == expected
    )


def test_resolution_matches_brute_force_for_many_similar_names(spark, as_if_large):
    rng, alphabet = random.Random(1), "ab𝐚"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(120)]
    feed_cards = [
        (name, rng.choice("xyz"))
        for name in rng.choices(names, [1 / n for n in range(1, 121)], k=500)
    ]
    site_cards = rng.sample(feed_cards, 6)
    counts = Counter(name for name, _ in feed_cards + site_cards)
    name_town_pairs = set(feed_cards)

    def resolve(name):
        candidates = {
            other
            for other in generate_typos(name, alphabet)
            if counts[other] >= 2 * counts[name]
        }
        candidates = [
            other
            for other in candidates
            if any({(name, town), (other, town)} <= name_town_pairs for town in "xyz")
        ]
        return (
            resolve(min(candidates, key=lambda c: (-counts[c], c)))
            if candidates and name not in dict(site_cards)
            else name
        )

    assert collect_resolved_employers(spark, site_cards, feed_cards) == {
        name: resolve(name) for name in counts
    }


def test_all_random_typos_resolve_to_canonical_name(spark):
    rng = random.Random(0)
    employers = [
        (f"{''.join(rng.choices(ascii_lowercase, k=9))} works", f"Town {n % 7}")
        for n in range(300)
    ]
    typos = {name: list(generate_typos(name, "xy")) for name, _ in employers}
    cases = [
        (name, name if n < 4 else rng.choice(typos[name]), town)
        for name, town in employers
        for n in range(6)
    ]
    resolved = collect_resolved_employers(
        spark, employers[:150], [case[1:] for case in cases]
    )
    assert all(
        resolved[raw_name] == canonical_name for canonical_name, raw_name, _ in cases
    )
