"""DuckDB SQL for the results of ``quartier.plans.steps.matching``."""

from quartier.plans.inputs_sql import (
    COMMUNES,
    MATCHES,
    CONTACTS_WITH_SPLIT_NAMES,
    place_key,
    town_key,
)

ROLE_COLUMNS = """
SELECT civilite, prenom, nom, complement_nom, adresse, complement_adrs, lieu_dit, cp, ville, id_client, pays, email, tel
FROM table_entree"""

SPLIT_NAMES = (
    f"SELECT id, full_name, gender, prenom, nom FROM {CONTACTS_WITH_SPLIT_NAMES}"
)

ADDRESS_KEYS = f"""
SELECT id, ville, {town_key("ville")} AS town_key, lieu_dit, {place_key("lieu_dit")} AS locality_key
FROM table_entree"""

PADDED_CODES = f"SELECT id, code_commune_insee, c_insee FROM {COMMUNES}"

COMMUNE_MATCHES = f"""
SELECT t.id, cp, ville, code_postal, nom_de_la_commune, c_insee
FROM table_entree t LEFT JOIN {COMMUNES} ON cp IS NOT DISTINCT FROM code_postal AND {town_key("ville")} = town_key"""

NEIGHBOURHOOD_MATCHES = f"SELECT id, c_insee, lieu_dit, code_iris FROM {MATCHES}"

IRIS_SUFFIXES = "SELECT id, code_iris, if(code_iris IS NULL, '0000', right(code_iris, 4)) AS c_iris FROM ref_iris"

MATCH_GRADES = f"SELECT id, cp, ville, lieu_dit, c_qualite_iris FROM {MATCHES}"

AREA_CODES = f"SELECT id, c_insee, c_iris, codgeo FROM {MATCHES}"

INDICATOR_MATCHES = f"""
SELECT t.id, codgeo, m.id AS area_id, rev, propr, et_niv2, tx_fammono
FROM {MATCHES} t LEFT JOIN maj_references m USING (codgeo)"""
