"""Tests for connected components, near duplicates and record linkage against brute force. All data is synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from quartier.models.linkage import FIELDS, LinkageModel
from quartier.operators.identity import build_identity_clusters
from quartier.operators.near_duplicates import (
    near_duplicate_groups,
    find_near_duplicates,
)
from quartier.plans import identity
from quartier.plans.inputs_sql import bare_key
from quartier.toolkit.components import connected_components
from tests.compare import run_sql

PERSON_SCHEMA = """
    id bigint, prenom string, nom string, adresse string, cp int, email string, tel string,
    num_voie int, lib_voie string
"""


def groups(pairs) -> set[frozenset]:
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_on_random_graph_with_small_batches(table, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(0)
    edges = [(rng.randint(-300, 300), rng.randint(-300, 300)) for _ in range(330)] + [
        (2**63 - 1, -(2**63)),
        (999, 999),
    ]
    actual = connected_components(
        table("a bigint, b bigint", *edges), chunk_edges=50
    ).collect()
    assert len(actual) == len(dict(actual)) and groups(actual) == components(edges)


def test_connected_components_on_long_chain_and_star_graph(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"})
    chain_edges = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(100_000, 130_000).selectExpr("-1L AS a", "id AS b")
    sizes = (
        connected_components(chain_edges.union(star_edges)).groupBy("component").count()
    )
    assert sorted(size for _, size in sizes.collect()) == [30_001, 50_001]


def test_match_key_links_at_most_twenty_rows(table):
    rows = [
        (n, None, "twenty@a.example" if n < 20 else "more@a.example", None)
        for n in range(41)
    ]
    actual = build_identity_clusters(
        table("id bigint, id_client string, email string, tel string", *rows)
    ).collect()
    assert sorted(actual) == [(n, 0, 20) if n < 20 else (n, n, 1) for n in range(41)]


def brute_force_similar_pairs(records) -> dict[tuple, float]:
    by_postcode = defaultdict(list)
    for row_id, cp, text in sorted(
        record for record in records if record[1] is not None
    ):
        trigrams = {text[i : i + 3] for i in range(len(text) - 2)}
        if len(trigrams) >= 10:
            by_postcode[cp].append((row_id, trigrams))
    pairs = {
        (a, b, cp): len(x & y) / len(x | y)
        for cp, rows in by_postcode.items()
        for (a, x), (b, y) in combinations(rows, 2)
    }
    return {pair: similarity for pair, similarity in pairs.items() if similarity >= 0.8}


def assert_high_recall(actual, expected: dict[tuple, float]) -> None:
    pairs = {tuple(row[:3]): row.similarity for row in actual}
    assert len(pairs) == len(actual) and pairs.items() <= expected.items()
    missed_scores = [
        similarity for pair, similarity in expected.items() if pair not in pairs
    ]
    n_fuzzy_pairs = sum(similarity < 1 for similarity in expected.values())
    assert (
        n_fuzzy_pairs > 0
        and 1 not in missed_scores
        and len(missed_scores) <= 0.03 * n_fuzzy_pairs
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_near_duplicate_recall_against_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = run_sql(
        f"SELECT id, cp, {bare_key('prenom')} || {bare_key('nom')} || {bare_key('adresse')} FROM table_entree",
        data_dir,
    )
    expected = brute_force_similar_pairs(
        tuple(row.values()) for row in texts.to_pylist()
    )
    assert_high_recall(
        identity.near_duplicate_customers(spark, data_dir).collect(), expected
    )


def test_near_duplicate_recall_with_address_skew_and_many_exact_duplicates(table):
    rng = random.Random(0)
    address = "12residencedesgrandschenes"
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(1200)
    ]
    names += [name[:-1] for name in names[:100]] + [names[0]] * 600
    rows = [
        (n, name, "", address, 1000, None, None, None, None)
        for n, name in enumerate(names)
    ]
    expected = brute_force_similar_pairs(
        (n, 1000, name + address) for n, name in enumerate(names)
    )
    assert_high_recall(
        find_near_duplicates(
            table(PERSON_SCHEMA, *rows), texts_per_share=100
        ).collect(),
        expected,
    )


def test_duplicate_groups_are_connected_components_of_pairs(spark, odd_dir):
    pairs = (
        identity.near_duplicate_customers(spark, odd_dir)
        .select("id_a", "id_b")
        .collect()
    )
    expected = [
        (member, min(group), len(group))
        for group in components(pairs)
        for member in group
    ]
    assert sorted(identity.duplicate_groups(spark, odd_dir).collect()) == sorted(
        expected
    )


def test_duplicate_groups_scale_without_enumerating_all_pairs(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "'Léa' AS prenom",
        "'Martin' AS nom",
        "'12 rue des Lila' || if(id % 2 = 0, 's', '') AS adresse",
        "1 AS cp",
    )
    assert near_duplicate_groups(df).groupBy(
        "group_id", "group_size"
    ).count().collect() == [(0, 300_000, 300_000)]


def make_household_members(rng: random.Random, n_people: int) -> list[list]:
    """Generate members of two-person households that share a surname, an address and sometimes a phone number."""
    surnames = [f"nom{rng.randrange(n_people)}" for _ in range(n_people)]
    return [
        [
            f"prenom{rng.randrange(80)}",
            surnames[n // 2],
            f"{n // 2} rue",
            f"p{n}@a.example",
            f"999{n - (n % 8 == 1):06}",
        ]
        for n in range(n_people)
    ]


def to_person_rows(people) -> list[tuple]:
    return [
        (n, first, last, street, 1000, email, tel, None, None)
        for n, (first, last, street, email, tel) in people
    ]


def with_noise(rng: random.Random, person: list) -> list:
    return [
        rng.choices([value, f"{value}000{rng.randrange(999)}", None], [80, 8, 12])[0]
        for value in person
    ]


def test_agreement_pattern_counts_match_brute_force(table):
    rng = random.Random(1)
    people = make_household_members(rng, 60)
    customers, contacts = (
        [with_noise(rng, rng.choice(people)) for _ in range(n)] + [[None] * 5]
        for n in (90, 40)
    )
    expected = Counter()
    for pair in product(contacts, customers):
        comparisons = [
            (1 << i, a == b) for i, (a, b) in enumerate(zip(*pair)) if a and b
        ]
        expected[
            sum(bit for bit, _ in comparisons),
            sum(bit for bit, agrees in comparisons if agrees),
        ] += 1
    linkage = LinkageModel(
        *(
            table(PERSON_SCHEMA, *to_person_rows(enumerate(rows)))
            for rows in (contacts, customers)
        )
    )
    assert Counter(linkage.pair_counts) == expected

    for match in linkage.best_matches().where("customer_id IS NOT NULL").collect():
        field_values = zip(FIELDS, contacts[match.id], customers[match.customer_id])
        assert match.agrees_on == ",".join(
            field for field, a, b in field_values if a and a == b
        )


def test_linkage_distinguishes_household_members(table):
    rng = random.Random(2)
    people = list(enumerate(make_household_members(rng, 3000)))
    customers = {n: with_noise(rng, person) for n, person in rng.sample(people, 2000)}
    contacts = {n: with_noise(rng, person) for n, person in rng.sample(people, 600)}
    linkage = LinkageModel(
        *(
            table(PERSON_SCHEMA, *to_person_rows(rows.items()))
            for rows in (contacts, customers)
        )
    )
    results = linkage.best_matches().collect()
    matches = [row for row in results if row.is_match]
    true_positives = sum(row.id == row.customer_id for row in matches)
    assert len(results) == len(contacts)
    assert true_positives > 0.95 * len(matches) and true_positives > 0.88 * len(
        contacts.keys() & customers.keys()
    )
    weights = {row.field: row for row in linkage.field_weights().collect()}
    assert (
        weights["email"].agree_weight
        > weights["first_name"].agree_weight
        > 0
        > weights["surname"].differ_weight
    )


def test_placeholder_email_does_not_cause_false_matches_or_dilute_email_weight(table):
    people = list(enumerate(make_household_members(random.Random(3), 1200)))
    for _, person in people[::3]:
        person[3] = "none@a.example"
    linkage = LinkageModel(
        *(
            table(PERSON_SCHEMA, *to_person_rows(rows))
            for rows in (people[800:], people[:1000])
        )
    )
    matches = (
        linkage.best_matches().where("is_match").select("id", "customer_id").collect()
    )
    assert sorted(matches) == [(n, n) for n in range(800, 1000)]
    assert linkage.field_weights().where("field = 'email'").first().agree_weight > 8


def test_linkage_agrees_with_exact_email_matches(spark, medium_dir):
    df = identity.record_linkage_model(spark, medium_dir).join(
        identity.contact_file_overlap(spark, medium_dir), "id"
    )
    match_rates = dict(
        df.groupBy("matched_on").agg(F.avg(F.col("is_match").cast("int"))).collect()
    )
    assert match_rates["email"] > 0.95 and match_rates["none"] < 0.05
    assert [
        row.field
        for row in identity.record_linkage_weights(spark, medium_dir).collect()
    ] == list(FIELDS)
