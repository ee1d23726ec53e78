"""DuckDB SQL for the results of ``quartier.plans.sheets``."""

from quartier.plans.inputs_sql import (
    AGE_BAND_LABELS,
    ESTIMATES,
    GEOCODE_COLUMNS,
    MATCHES,
    TITLE_SEX,
    age_band,
)

GEOCODED = f"SELECT civilite, prenom, nom, lieu_dit, cp, ville, id_client, {GEOCODE_COLUMNS} FROM {MATCHES}"
WITH_INDICATORS = f"SELECT * FROM ({GEOCODED}) LEFT JOIN maj_references USING (codgeo)"

# CTEs for the three source tables used by the sheet queries.
SOURCE_CTES = f"""
WITH geocoded AS (SELECT *, {TITLE_SEX} AS sexe, c_insee AS code_insee FROM ({GEOCODED})),
     aged AS (SELECT ville, 'NA' AS sexe, age FROM {ESTIMATES}),
     profiled AS ({WITH_INDICATORS})
"""


def counts(table: str, key: str) -> str:
    return f"SELECT {key}, count(*) AS counts FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL"


def shares(table: str, key: str, alias: str = "pourcentage") -> str:
    return f"SELECT {key}, counts / sum(counts) OVER () AS {alias} FROM ({counts(table, key)})"


def group_mean_sql(table: str, key: str, value_col: str, alias: str) -> str:
    return f"SELECT {key}, avg({value_col}) AS {alias} FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL"


def sex_crosstab_sql(table: str, key: str) -> str:
    return f"""SELECT {key}, count(*) FILTER (sexe = 'Femme') AS femme, count(*) FILTER (sexe = 'Homme') AS homme
FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL"""


def column_totals_sql(
    table: str, label_col: str, columns: list[str], alias: str = "counts"
) -> str:
    sums = ", ".join(f"coalesce(sum({column}), 0)::DOUBLE" for column in columns)
    return f"SELECT unnest({columns}) AS {label_col}, unnest([{sums}]) AS {alias} FROM {table}"


def bands(table: str, age_col: str) -> str:
    return f"""SELECT tranche_age, count({age_col}) AS counts
FROM unnest({AGE_BAND_LABELS}) b(tranche_age) LEFT JOIN {table} ON tranche_age = {age_band(age_col)} GROUP BY ALL"""


# Sheet name -> (query over ``SOURCE_CTES``, sort order in terms of its label column and first value column).
SHEETS = {
    "count_by_title": (counts("geocoded", "civilite"), "value DESC, label"),
    "count_by_town": (counts("geocoded", "ville"), "value DESC, label"),
    "share_by_sex": (shares("geocoded", "sexe"), "value DESC, label"),
    "sex_by_town": (sex_crosstab_sql("geocoded", "ville"), "label"),
    "count_by_commune": (counts("geocoded", "code_insee"), "value DESC, label"),
    "share_by_commune": (shares("geocoded", "code_insee"), "value DESC, label"),
    "share_by_town": (shares("geocoded", "ville"), "value DESC, label"),
    "age_distribution": (counts("aged", "age"), "label"),
    "mean_age_by_town": (
        group_mean_sql("aged", "ville", "age", "moyenne_age"),
        "label",
    ),
    "age_band_distribution": (bands("aged", "age"), "value DESC, label"),
    "mean_age_by_sex": (group_mean_sql("aged", "sexe", "age", "age_moyen"), "label"),
    "mean_income_by_town": (
        group_mean_sql("profiled", "ville", "rev", "moyenne_revenu"),
        "label",
    ),
    "housing_totals": (
        column_totals_sql("profiled", "type_logement", ["propr", "locat", "locat_hlm"]),
        "label <> 'propr', label",
    ),
    "housing_quality_by_commune": (
        group_mean_sql(
            "profiled",
            "nom_de_la_commune",
            "c_indice_qualite_logement",
            "qualite_logement_moyenne",
        ),
        "label",
    ),
    "education_totals": (
        column_totals_sql(
            "profiled", "niveau_education", ["et_niv0", "et_niv1", "et_niv2"]
        ),
        "label",
    ),
    "single_parent_rate_by_commune": (
        group_mean_sql(
            "profiled",
            "nom_de_la_commune",
            "tx_fammono",
            "taux_familles_monoparentales",
        ),
        "label",
    ),
    "couple_totals": (
        column_totals_sql("profiled", "type_couple", ["tx_coupsenf", "tx_coupaenf"]),
        "label DESC",
    ),
    "income_quality_by_town": (
        group_mean_sql(
            "profiled", "ville", "c_indice_qualite_rev", "qualite_revenu_moyenne"
        ),
        "label",
    ),
}

COUNT_BY_TITLE = SOURCE_CTES + SHEETS["count_by_title"][0]
COUNT_BY_TOWN = SOURCE_CTES + SHEETS["count_by_town"][0]
SHARE_BY_SEX = SOURCE_CTES + SHEETS["share_by_sex"][0]
SEX_BY_TOWN = SOURCE_CTES + SHEETS["sex_by_town"][0]
COUNT_BY_COMMUNE = SOURCE_CTES + SHEETS["count_by_commune"][0]
SHARE_BY_COMMUNE = SOURCE_CTES + SHEETS["share_by_commune"][0]
SHARE_BY_TOWN = SOURCE_CTES + SHEETS["share_by_town"][0]
AGE_DISTRIBUTION = SOURCE_CTES + SHEETS["age_distribution"][0]
MEAN_AGE_BY_TOWN = SOURCE_CTES + SHEETS["mean_age_by_town"][0]
AGE_BAND_DISTRIBUTION = SOURCE_CTES + SHEETS["age_band_distribution"][0]
MEAN_AGE_BY_SEX = SOURCE_CTES + SHEETS["mean_age_by_sex"][0]
MEAN_INCOME_BY_TOWN = SOURCE_CTES + SHEETS["mean_income_by_town"][0]
HOUSING_TOTALS = SOURCE_CTES + SHEETS["housing_totals"][0]
HOUSING_QUALITY_BY_COMMUNE = SOURCE_CTES + SHEETS["housing_quality_by_commune"][0]
EDUCATION_TOTALS = SOURCE_CTES + SHEETS["education_totals"][0]
SINGLE_PARENT_RATE_BY_COMMUNE = SOURCE_CTES + SHEETS["single_parent_rate_by_commune"][0]
COUPLE_TOTALS = SOURCE_CTES + SHEETS["couple_totals"][0]
INCOME_QUALITY_BY_TOWN = SOURCE_CTES + SHEETS["income_quality_by_town"][0]
