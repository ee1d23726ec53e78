"""Match addresses to communes and neighbourhoods.

Matching uses two joins: postcode and town determine the commune, then commune and locality determine the
neighbourhood. Place names are compared by normalized key, and joins are null-safe. Addresses are not shuffled
as long as the lookup tables are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.functions import geo
from quartier.functions.base import ColumnOrName, quoted
from quartier.functions.csv_text import whole_number
from quartier.functions.text import locality_key, town_key, words
from quartier.operators.columns import (
    normalize_columns,
    normalize_name,
    require_columns,
    cast_codes_to_string,
)
from quartier.toolkit.joins import broadcast_if_small

GEOCODE_COLUMNS = (
    "code_postal",
    "nom_de_la_commune",
    "c_insee",
    "c_iris",
    "c_qualite_iris",
    "codgeo",
)
BEST_MATCH_COLUMNS = (
    "nom_de_la_commune",
    "c_insee",
    "dept",
    "c_iris",
    "c_qualite_iris",
    "codgeo",
    "n_candidates",
)


@dataclass(frozen=True)
class Roles:
    """Mapping from roles to customer file columns. An unmapped address role is treated as null."""

    civilite: str | None = None
    prenom: str | None = None
    nom: str | None = None
    complement_nom: str | None = None
    adresse: str | None = None
    complement_adrs: str | None = None
    lieu_dit: str | None = None
    cp: str | None = None
    ville: str | None = None
    id_client: str | None = None
    pays: str | None = None
    email: str | None = None
    tel: str | None = None

    @classmethod
    def same_named(cls, *roles: str) -> Roles:
        """Map the given roles (all by default) to columns of the same name."""
        return cls(**{role: role for role in roles or asdict(cls())})

    def bound(self) -> dict[str, str]:
        return {
            role: column for role, column in asdict(self).items() if column is not None
        }

    def renamed(self, rename_fn: Callable[[str], str]) -> Roles:
        return Roles(
            **{role: rename_fn(column) for role, column in self.bound().items()}
        )


STANDARD_ROLES = Roles.same_named(
    "civilite", "prenom", "nom", "lieu_dit", "cp", "ville", "id_client"
)


def select_roles(customers: DataFrame, roles: Roles) -> DataFrame:
    """Select the mapped columns in role order."""
    columns = dict.fromkeys(roles.bound().values())
    return require_columns(customers, columns).select(*map(quoted, columns))


def split_full_name(
    customers: DataFrame, full_name: str = "nom", where: Column | bool = True
) -> DataFrame:
    """Split the first three words of a full name into ``gender``, ``prenom`` and ``nom``.

    Missing words become null and extra words are dropped. Rows not matching ``where`` keep their existing values.
    """
    parts = words(full_name)
    columns = {}
    for index, name in enumerate(("gender", "prenom", "nom")):
        existing_value = F.col(name) if name in customers.columns else None
        columns[name] = F.when(F.lit(where), F.get(parts, index)).otherwise(
            existing_value
        )
    return customers.withColumns(columns)


def _postcode_as_int(df: DataFrame, name: str | None) -> Column:
    """Convert a postcode column of any type to integers."""
    if name is None:
        return F.lit(None).cast("int")
    return (
        F.col(name)
        if dict(df.dtypes).get(name) in ("int", "bigint")
        else whole_number(name)
    )


def _column_as_string(name: str | None) -> Column:
    return (F.col(name) if name else F.lit(None)).cast("string")


def with_commune_key(postcodes: DataFrame) -> DataFrame:
    """Add padded commune codes and the name-based join key ``commune_key`` to the postcode table."""
    require_columns(
        postcodes,
        ("code_postal", "nom_de_la_commune", "code_commune_insee"),
        "the postcode table",
    )
    return postcodes.withColumns(
        {
            "code_postal": _postcode_as_int(postcodes, "code_postal"),
            "commune_key": town_key("nom_de_la_commune"),
            "c_insee": geo.pad_commune_code("code_commune_insee"),
        }
    )


def with_iris_key(neighbourhoods: DataFrame) -> DataFrame:
    """Add the label-based join key ``iris_key`` to the neighbourhood table."""
    require_columns(
        neighbourhoods, ("depcom", "lib_iris", "code_iris"), "the neighbourhood table"
    )
    df = cast_codes_to_string(
        neighbourhoods, depcom=geo.COMMUNE_CODE_LENGTH, code_iris=geo.AREA_CODE_LENGTH
    )
    return df.withColumn("iris_key", locality_key("lib_iris"))


def join_commune(
    customers: DataFrame, postcodes: DataFrame, roles: Roles = STANDARD_ROLES
) -> DataFrame:
    """Left join ``postcodes`` to add ``code_postal``, ``nom_de_la_commune`` and ``c_insee``, one row per match."""
    communes = with_commune_key(postcodes).select(
        "code_postal", "nom_de_la_commune", "c_insee", "commune_key"
    )
    keyed = customers.withColumns(
        {
            "_cp": _postcode_as_int(customers, roles.cp),
            "_town": town_key(_column_as_string(roles.ville)),
        }
    )
    join_condition = F.expr("_cp <=> code_postal AND _town = commune_key")
    return keyed.join(broadcast_if_small(communes), join_condition, "left").drop(
        "_cp", "_town", "commune_key"
    )


def join_iris(
    customers: DataFrame, neighbourhoods: DataFrame, roles: Roles = STANDARD_ROLES
) -> DataFrame:
    """Left join ``neighbourhoods`` to add ``code_iris`` to the output of ``join_commune``, one row per match."""
    iris_lookup = with_iris_key(neighbourhoods).selectExpr(
        "depcom AS _commune", "iris_key", "code_iris"
    )
    keyed = customers.withColumn(
        "_locality", locality_key(_column_as_string(roles.lieu_dit))
    )
    join_condition = F.expr("c_insee <=> _commune AND _locality = iris_key")
    return keyed.join(broadcast_if_small(iris_lookup), join_condition, "left").drop(
        "_commune", "_locality", "iris_key"
    )


def _with_area_codes(matched: DataFrame) -> DataFrame:
    c_iris = geo.iris_suffix("code_iris")
    return matched.withColumns(
        {
            "c_iris": c_iris,
            "c_qualite_iris": geo.match_grade("c_insee", "code_iris"),
            "codgeo": geo.area_code("c_insee", c_iris),
        }
    ).drop("code_iris")


def with_all_matches(
    customers: DataFrame,
    postcodes: DataFrame,
    neighbourhoods: DataFrame,
    roles: Roles = STANDARD_ROLES,
) -> DataFrame:
    """Add ``GEOCODE_COLUMNS`` without normalizing the input columns, with one row per combination of matches.

    An input column with a conflicting name is replaced, or suffixed with ``_client`` if it is mapped to a role.
    """
    added_columns = ("code_iris", *GEOCODE_COLUMNS)
    renames = {
        name: f"{name}_client"
        for name in roles.bound().values()
        if name in added_columns
    }
    roles = roles.renamed(lambda name: renames.get(name, name))
    with_communes = join_commune(
        customers.withColumnsRenamed(renames).drop(*added_columns), postcodes, roles
    )
    return _with_area_codes(join_iris(with_communes, neighbourhoods, roles))


def geocode(
    customers: DataFrame,
    postcodes: DataFrame,
    neighbourhoods: DataFrame,
    roles: Roles = STANDARD_ROLES,
    full_names: Column | bool = False,
) -> DataFrame:
    """Add ``GEOCODE_COLUMNS`` to a customer file, with one row per combination of matches.

    Unmatched customers are kept, but duplicate lookup keys cause join fan-out; ``BestMatch`` avoids this.
    Column names are normalized and only the mapped columns are kept. If ``full_names`` is true or a row
    predicate, the column mapped to ``nom`` is split into title, first name and surname, and all columns are kept.
    """
    require_columns(customers, roles.bound().values(), "the customer file")
    if full_names is False:
        prepared = normalize_columns(select_roles(customers, roles))
    elif roles.nom is None:
        raise ValueError("bind the role 'nom' to the column that holds the full name")
    else:
        flagged = normalize_columns(customers.withColumn("_split", F.lit(full_names)))
        prepared = split_full_name(
            flagged, normalize_name(roles.nom), F.col("_split")
        ).drop("_split")
    return with_all_matches(
        prepared, postcodes, neighbourhoods, roles.renamed(normalize_name)
    )


def _build_commune_lookup(postcodes: DataFrame) -> DataFrame:
    """Build a lookup by postcode and town key, with one commune in ``_commune`` and any others in ``_rivals``."""
    key_columns = ["code_postal", "commune_key"]
    commune_expr = "struct(min(id) AS id, min_by(nom_de_la_commune, id) AS name, c_insee, count(*) AS n_rows)"
    return (
        with_commune_key(postcodes)
        .repartition(*key_columns)
        .groupBy(*key_columns, "c_insee")
        .agg(F.expr(f"{commune_expr} AS commune"))
        .groupBy(*key_columns)
        .agg(F.collect_list("commune").alias("communes"))
        .selectExpr(*key_columns, "communes[0]", "slice(communes, 2, size(communes))")
        .toDF("_town_cp", "_town_key", "_commune", "_rivals")
    )


def _build_iris_lookup(neighbourhoods: DataFrame) -> DataFrame:
    """Build a lookup by commune and locality key, with the best neighbourhood code and the source row count."""
    best_code = F.min_by(
        "code_iris", F.struct(geo.match_grade("depcom", "code_iris"), "id")
    )
    return (
        with_iris_key(neighbourhoods)
        .repartition("iris_key")
        .groupBy("depcom", "iris_key")
        .agg(F.struct(best_code.alias("code_iris"), F.count("*").alias("n_rows")))
        .toDF("_label_commune", "_label_key", "_label")
    )


def _null_safe_map_key(c_insee: ColumnOrName) -> Column:
    """Wrap a commune code in an array so it is a valid map key even when null."""
    return F.array(c_insee)


def _build_candidate_struct(commune: Column, iris_match: Column) -> Column:
    """Build a candidate match struct, with fields ordered so the best candidate sorts first."""
    return F.struct(
        geo.match_grade(commune["c_insee"], iris_match["code_iris"]).alias("grade"),
        commune.alias("commune"),
        iris_match["code_iris"].alias("code_iris"),
        (commune["n_rows"] * F.coalesce(iris_match["n_rows"], F.lit(1))).alias(
            "n_matches"
        ),
    )


class BestMatch:
    """Assign each address exactly one geocode: the best-graded ``geocode`` match, with ties broken by lookup id.

    The lookup tables are deduplicated by join key, so addresses are neither duplicated nor aggregated, and
    streaming input is supported. In the rare case that a town matches several communes, its locality is also
    looked up across all communes and the best candidate is selected within the row.
    """

    def __init__(self, postcodes: DataFrame, neighbourhoods: DataFrame):
        self.postcodes = postcodes
        self.neighbourhoods = neighbourhoods
        iris_lookup = _build_iris_lookup(neighbourhoods)
        iris_by_commune = F.map_from_entries(
            F.collect_list(F.struct(_null_safe_map_key("_label_commune"), "_label"))
        )
        locality_lookup = (
            iris_lookup.groupBy("_label_key")
            .agg(iris_by_commune)
            .toDF("_namesake_key", "_namesakes")
        )
        self._towns = broadcast_if_small(_build_commune_lookup(postcodes))
        self._labels = broadcast_if_small(iris_lookup)
        self._namesakes = broadcast_if_small(locality_lookup)

    def __call__(self, addresses: DataFrame) -> DataFrame:
        """Add ``BEST_MATCH_COLUMNS`` to a DataFrame with ``cp``, ``ville`` and ``lieu_dit`` columns."""
        require_columns(addresses, ("cp", "ville", "lieu_dit"))
        join_keys = {
            "_cp": _postcode_as_int(addresses, "cp"),
            "_town": town_key("ville"),
            "_locality": locality_key("lieu_dit"),
        }
        candidates = {
            "_first": _build_candidate_struct(F.col("_commune"), F.col("_label")),
            "_others": F.transform(
                "_rivals",
                lambda commune: _build_candidate_struct(
                    commune, F.col("_namesakes")[_null_safe_map_key(commune["c_insee"])]
                ),
            ),
        }
        best_matches = (
            addresses.withColumns(join_keys)
            .join(self._towns, F.expr("_cp <=> _town_cp AND _town = _town_key"), "left")
            .join(
                self._labels,
                F.expr(
                    "_commune.c_insee <=> _label_commune AND _locality = _label_key"
                ),
                "left",
            )
            .join(
                self._namesakes,
                F.expr("if(size(_rivals) > 0, _locality, NULL) = _namesake_key"),
                "left",
            )
            .withColumns(candidates)
            .selectExpr(
                *(
                    quoted(name)
                    for name in addresses.columns
                    if name not in BEST_MATCH_COLUMNS
                ),
                "least(_first, array_min(_others)) AS _best",
                "coalesce(aggregate(_others.n_matches, _first.n_matches, (sum, n) -> sum + n), _label.n_rows, 1) AS _n",
            )
        )
        c_insee = F.col("_best.commune.c_insee")
        c_iris = geo.iris_suffix("_best.code_iris")
        output_columns = {
            "nom_de_la_commune": F.col("_best.commune.name"),
            "c_insee": c_insee,
            "dept": geo.dept_of(c_insee),
            "c_iris": c_iris,
            "c_qualite_iris": F.col("_best.grade"),
            "codgeo": geo.area_code(c_insee, c_iris),
            "n_candidates": F.col("_n"),
        }
        return best_matches.withColumns(output_columns).drop("_best", "_n")

    def within_commune(self, addresses: DataFrame) -> DataFrame:
        """Add ``c_iris``, ``c_qualite_iris`` and ``codgeo`` to rows whose ``c_insee`` is already resolved."""
        join_condition = F.expr("c_insee <=> _label_commune AND _locality = _label_key")
        matched = addresses.withColumn("_locality", locality_key("lieu_dit")).join(
            self._labels, join_condition, "left"
        )
        return _with_area_codes(
            matched.selectExpr(*map(quoted, addresses.columns), "_label.code_iris")
        )
