"""Unsupervised probabilistic record linkage (Fellegi and Sunter 1969), without generating candidate pairs.

Each contact-customer pair has an agreement pattern: the fields that are non-null in both, and the subset of
those that agree. Joining two aggregated counts gives the number of pairs that agree on at least a given set of
fields, and inclusion-exclusion converts these into the exact count of each pattern over all pairs. No blocking
is needed, and a value shared by thousands of records costs no more than any other.

Expectation-maximisation then fits three latent classes to the patterns (Winkler 1993): same person, same
household, and unrelated. Without the household class, relatives would be matched as the same person.
Sets of fields are represented as bit masks throughout.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions.contact import mail_key, phone_key
from quartier.functions.text import bare_key
from quartier.toolkit.concurrency import run_concurrently
from quartier.toolkit.joins import join_aggregate, join_lookup
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize
from quartier.toolkit.session import settings
from quartier.toolkit.sizing import get_rows_per_task, limit_task_size

FIELDS = ("first_name", "surname", "address", "email", "phone")
_FIELD_INDICES = range(len(FIELDS))
# Fields whose values identify one person or household, unless they are placeholders.
_PERSONAL_FIELDS = ("email", "phone")

# Initial per-field agreement probabilities for each class: same person, same household and unrelated.
_INITIAL_PROBABILITIES = (
    (0.9, 0.9, 0.8, 0.8, 0.8),
    (0.01, 0.8, 0.8, 0.01, 0.1),
    (0.01, 0.001, 0.0001, 0.001, 0.001),
)
_SAME_PERSON = 0

_ITERATIONS = 200
_MIN_PROBABILITY = 1e-15

AgreementPattern = tuple[int, int]


def _field_values() -> list[Column]:
    def to_key_or_null(text: Column) -> Column:
        return F.nullif(bare_key(text), F.lit(""))

    street = F.coalesce(
        F.concat(F.col("num_voie").cast("string"), "lib_voie"), "adresse"
    )
    address = F.concat(F.col("cp").cast("string"), F.lit(" "), to_key_or_null(street))
    return [
        to_key_or_null(F.col("prenom")),
        to_key_or_null(F.col("nom")),
        address,
        mail_key("email"),
        phone_key("tel"),
    ]


def _hash_fields(rows: DataFrame) -> DataFrame:
    """Return each ``id`` with a hash of each of its ``FIELDS``, preserving nulls."""
    values = rows.select("id", *_field_values()).toDF("id", *FIELDS)
    hash_exprs = (
        f"if({field} IS NULL, NULL, xxhash64({field}, '{field}')) AS {field}"
        for field in FIELDS
    )
    return materialize(values.selectExpr("id", *hash_exprs), "fields")


def _with_comparison_columns(hashed: DataFrame) -> DataFrame:
    """Add ``filled``, a bit mask of the non-null fields, and ``hashes``, an array of the field hashes."""
    non_null_mask = " + ".join(
        f"if({field} IS NULL, 0, {1 << i})" for i, field in enumerate(FIELDS)
    )
    return hashed.selectExpr(
        "*", f"{non_null_mask} AS filled", f"array({', '.join(FIELDS)}) AS hashes"
    )


def _with_value_weights(
    contacts: DataFrame, customers: DataFrame, frequency_threshold: int
) -> DataFrame:
    """Add ``<field>_weight`` for each of ``_PERSONAL_FIELDS`` to down-weight agreement on frequent values.

    Above ``frequency_threshold``, the weight is inversely proportional to the squared number of customers with the
    value, so all agreements on a placeholder together count for less than one ordinary agreement.
    """
    for field in _PERSONAL_FIELDS:
        frequent_values = (
            customers.where(F.isnotnull(field))
            .groupBy(field)
            .count()
            .where(F.col("count") > frequency_threshold)
        )
        weights = frequent_values.select(
            field,
            F.pow(frequency_threshold / F.col("count"), 2).alias(f"{field}_weight"),
        )
        contacts = join_aggregate(contacts, weights, field).fillna(
            1.0, f"{field}_weight"
        )
    return contacts


def _nullify_unmatched_hashes(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Null out hashes absent from ``other_rows``. These can never agree, and make up the majority."""
    exploded = rows.select(
        "id", "filled", F.posexplode("hashes").alias("place", "hash")
    )
    matched = join_aggregate(
        exploded,
        other_rows.select(F.explode("hashes").alias("hash")).distinct(),
        "hash",
        "semi",
    )
    hash_exprs = ", ".join(f"max(if(place = {i}, hash, NULL))" for i in _FIELD_INDICES)
    return matched.groupBy("id", "filled").agg(F.expr(f"array({hash_exprs}) AS hashes"))


def _agreement_keys(rows: DataFrame) -> DataFrame:
    """Explode to one row per ``id`` and non-empty subset of its hashed fields, with a composite join ``key``."""
    non_null_mask = " + ".join(
        f"if(hashes[{i}] IS NULL, 0, {1 << i})" for i in _FIELD_INDICES
    )
    key_expr = " ^ ".join(
        f"if(agreed & {1 << i} > 0, hashes[{i}], 0L)" for i in _FIELD_INDICES
    )
    return (
        rows.withColumn(
            "agreed", F.expr(f"explode(sequence(1, {2 ** len(FIELDS) - 1}))")
        )
        .where(f"agreed & ({non_null_mask}) = agreed")
        .withColumn("key", F.expr(key_expr))
    )


def _exact_counts(
    cumulative_counts: dict[AgreementPattern, Decimal],
) -> dict[AgreementPattern, Decimal]:
    """Convert counts of pairs agreeing on at least a set of fields to exact pattern counts by inclusion-exclusion."""
    counts = dict(cumulative_counts)
    for bit in (1 << i for i in _FIELD_INDICES):
        for comparable, agreed in counts:
            if not agreed & bit:
                counts[comparable, agreed] -= counts.get((comparable, agreed | bit), 0)
    return counts


def _patterns_to_masks(
    patterns: list[AgreementPattern],
) -> tuple[np.ndarray, np.ndarray]:
    """Return agreement and disagreement masks, with one row per pattern and one column per field."""
    bits = np.array(patterns, dtype=int).reshape(-1, 2, 1) >> np.arange(len(FIELDS)) & 1
    return bits[:, 1], bits[:, 0] - bits[:, 1]


def _agreements(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per contact and pattern, count customers agreeing on at least its fields, with their lowest id and weight."""
    customers_by_key = (
        _agreement_keys(_nullify_unmatched_hashes(customers, contacts))
        .groupBy("agreed", "key", F.col("filled").alias("customer_filled"))
        .agg(F.count("*").alias("n"), F.min("id").alias("customer_id"))
    )
    joined = join_aggregate(
        _agreement_keys(contacts), customers_by_key, ["agreed", "key"], "inner"
    )
    weight = " * ".join(
        f"if(agreed & {1 << FIELDS.index(field)} > 0, {field}_weight, 1)"
        for field in _PERSONAL_FIELDS
    )
    return joined.selectExpr(
        "id",
        "filled & customer_filled AS comparable",
        "agreed",
        "n",
        "customer_id",
        f"{weight} AS weight",
    )


def _count_pairs(
    agreements: DataFrame, contacts: DataFrame, customers: DataFrame
) -> dict[AgreementPattern, Decimal]:
    """Compute the weighted pair count for each agreement pattern. There are at most 243 patterns."""
    sums = agreements.groupBy("comparable", "agreed").agg(
        F.expr("sum(CAST(n * weight AS decimal(28, 9)))")
    )
    aggregates = (
        sums,
        contacts.groupBy("filled").count(),
        customers.groupBy("filled").count(),
    )
    agreement_counts, *counts_by_mask = run_concurrently(
        contacts.sparkSession, [df.collect for df in aggregates]
    )
    cumulative_counts = Counter(
        {(comparable, agreed): n for comparable, agreed, n in agreement_counts}
    )
    for (contact_mask, n_contacts), (customer_mask, n_customers) in product(
        *counts_by_mask
    ):
        cumulative_counts[contact_mask & customer_mask, 0] += n_contacts * n_customers
    return _exact_counts(dict(sorted(cumulative_counts.items())))


class LinkageModel:
    """Linkage model fitted on two DataFrames with the customer schema. ``chances`` holds the fitted agreement rates.

    Agreement on an email or phone shared by more than ``frequency_threshold`` customers is down-weighted.
    """

    def __init__(
        self, contacts: DataFrame, customers: DataFrame, frequency_threshold: int = 8
    ):
        spark = contacts.sparkSession
        # Cap the rows per file: a task reads at least one file and explodes each row into one row per field.
        with settings(
            spark,
            {
                "spark.sql.files.maxRecordsPerFile": str(
                    get_rows_per_task(spark) // len(FIELDS)
                )
            },
        ):
            hashed = run_concurrently(
                spark,
                [partial(_hash_fields, contacts), partial(_hash_fields, customers)],
            )
        contacts, customers = map(_with_comparison_columns, hashed)
        self._contacts = contacts.select("id")
        with limit_task_size(
            spark, (contacts.count() + customers.count()) * (2 ** len(FIELDS) - 1)
        ):
            weighted = _with_value_weights(contacts, customers, frequency_threshold)
            self._agreements = materialize(
                _agreements(weighted, customers), "agreements"
            )
        self.pair_counts = _count_pairs(self._agreements, contacts, customers)
        self._fit()

    def _class_chances(self) -> np.ndarray:
        """Return the posterior class probabilities for each pattern."""
        agrees, disagrees = _patterns_to_masks(list(self.pair_counts))
        joint = self.class_shares * np.exp(
            agrees @ np.log(self.chances).T + disagrees @ np.log1p(-self.chances).T
        )
        return joint / joint.sum(axis=1, keepdims=True)

    def _fit(self) -> None:
        agrees, disagrees = _patterns_to_masks(list(self.pair_counts))
        counts = np.array(list(self.pair_counts.values()), dtype=float).clip(0)
        initial_probs = np.array(_INITIAL_PROBABILITIES)
        n_related = 1 + counts[agrees.sum(axis=1) >= 3].sum()
        self.chances = initial_probs
        self.class_shares = np.array([n_related, n_related, 1 + counts.sum()]) / (
            2 * n_related + 1 + counts.sum()
        )
        for _ in range(_ITERATIONS):
            expected_counts = self._class_chances() * counts[:, None]
            # Smooth with one pseudo-count per class at the initial probabilities, so empty classes stay well defined.
            agreement_probs = (expected_counts.T @ agrees + initial_probs) / (
                expected_counts.T @ (agrees + disagrees) + 1
            )
            self.chances = agreement_probs.clip(_MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
            self.class_shares = (expected_counts.sum(axis=0) + 1) / (
                counts.sum() + len(initial_probs)
            )

    def field_weights(self) -> DataFrame:
        """Return each field's agreement rates and its agreement and disagreement weights (log2 likelihood ratios)."""
        p_person, p_household, p_unrelated = self.chances
        columns = [
            p_person,
            p_household,
            p_unrelated,
            np.log2(p_person / p_unrelated),
            np.log2((1 - p_person) / (1 - p_unrelated)),
        ]
        return create_literal_df(
            self._contacts.sparkSession,
            zip(FIELDS, *(column.tolist() for column in columns)),
            "field string, p_same_person double, p_same_home double, p_strangers double, "
            "agree_weight double, differ_weight double",
        )

    def _pattern_table(self) -> DataFrame:
        """Return each pattern's match probability, raised where needed so an extra agreeing field never lowers it."""
        fitted = dict(
            zip(self.pair_counts, self._class_chances()[:, _SAME_PERSON].tolist())
        )
        rows = []
        for comparable, agreed in fitted:
            probability = max(
                p
                for (other_comparable, subset), p in fitted.items()
                if other_comparable == comparable and subset & agreed == subset
            )
            field_names = ",".join(
                name for i, name in enumerate(FIELDS) if agreed >> i & 1
            )
            rows.append((comparable, agreed, probability, field_names))
        schema = "comparable int, agreed int, probability double, agrees_on string"
        return create_literal_df(self._contacts.sparkSession, rows, schema)

    def best_matches(self, threshold: float = 0.5) -> DataFrame:
        """Return each contact's most likely customer, the agreeing fields and the match ``probability``.

        ``n_candidates`` counts the customers tied for that match. A contact with no field agreeing with any
        customer gets a null ``customer_id`` and probability 0.
        """
        rank_key = F.expr("struct(probability, bit_count(agreed), -customer_id)")
        best = F.max_by(
            F.struct("customer_id", "agrees_on", "probability", "n"), rank_key
        )
        scored = join_lookup(
            self._agreements, self._pattern_table(), ["comparable", "agreed"]
        )
        scored = scored.withColumn("probability", F.expr("probability * weight"))
        matches = self._contacts.join(
            scored.groupBy("id").agg(best.alias("best")), "id", "left"
        ).selectExpr(
            "id",
            "best.customer_id",
            "coalesce(best.agrees_on, '') AS agrees_on",
            "coalesce(best.n, 0) AS n_candidates",
            "coalesce(best.probability, 0D) AS probability",
            f"coalesce(best.probability >= {threshold}, false) AS is_match",
        )
        with limit_task_size(
            matches.sparkSession, self._agreements.count() + self._contacts.count()
        ):
            return materialize(matches, "matches")
