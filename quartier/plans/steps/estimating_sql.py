"""DuckDB SQL for the results of ``quartier.plans.steps.estimating``."""

from quartier.plans.demographics_sql import shrunk_ages_sql
from quartier.plans.inputs_sql import (
    ESTIMATES,
    NAME_AGES,
    NAME_SEX,
    CUSTOMERS_WITH_GEOCODES,
    TITLE_SEX,
    age_band,
    fold,
)

REQUIRED_COLUMNS = "SELECT prenom, sexe, age_declare, id FROM table_entree"

GEOCODE_JOIN_KEYS = """
SELECT id::VARCHAR AS row_key, id_client AS client_key, coalesce(row_key = client_key, false) AS same_key
FROM table_entree"""

JOINED_GEOCODES = (
    f"SELECT id, c_insee, c_iris, c_qualite_iris, codgeo FROM {CUSTOMERS_WITH_GEOCODES}"
)

JOINED_AREA_AGES = f"SELECT id, codgeo, e_age_geo FROM {ESTIMATES}"

FIRST_NAME_KEYS = f"SELECT id, prenom, {fold('prenom')} AS name_key FROM table_entree"

FIRST_NAME_AGES = f"SELECT id, prenom, e_age_prenom FROM ({FIRST_NAME_KEYS}) LEFT JOIN {NAME_AGES} USING (name_key)"

BLENDED_AGES = f"SELECT id, e_age_geo, e_age_prenom, e_age FROM {ESTIMATES}"

DECLARED_AGES = """
SELECT id, age_declare, NULL::DOUBLE AS e_age_geo, NULL::DOUBLE AS e_age_prenom, age_declare::DOUBLE AS e_age,
       1 AS e_top_age_ok
FROM table_entree"""

AGES_SHRUNK_BY_COMMUNE = f"SELECT id, c_insee, e_age AS e_age_raw, shrunk AS e_age FROM {shrunk_ages_sql('c_insee')}"

AGES_SHRUNK_TO_MEAN = (
    f"SELECT id, e_age AS e_age_raw, shrunk AS e_age FROM {shrunk_ages_sql('true')}"
)

AGE_SOURCES = f"SELECT id, e_age, e_top_age_ok FROM {ESTIMATES}"

BIRTH_YEARS = f"SELECT id, e_age, e_annee_naissance FROM {ESTIMATES}"

CONFIDENCE_LABELS = (
    f"SELECT id, e_age_geo, e_age_prenom, indice_conf_age FROM {ESTIMATES}"
)

FIXED_COLUMNS = (
    f"SELECT id, 'NA' AS sexe, 0.9::DOUBLE AS e_p_5ans FROM {CUSTOMERS_WITH_GEOCODES}"
)

ESTIMATED_SEXES = f"SELECT id, sexe, prenom, if(sexe IN ('H', 'F'), sexe, {NAME_SEX}) AS e_sexe FROM table_entree"

TITLE_SEXES = f"SELECT id, civilite, {TITLE_SEX} AS sexe FROM table_entree"

REPORT_AGES = f"SELECT id, e_annee_naissance, age FROM {ESTIMATES}"

REPORT_AGE_BANDS = f"SELECT id, age, {age_band('age')} AS tranche_age FROM {ESTIMATES}"
