"""DuckDB SQL equivalents of the jobs in ``quartier.plans.enrichment``."""

from quartier.plans import sheets_sql
from quartier.plans.ingestion_sql import STORED_VALUES
from quartier.plans.inputs_sql import ESTIMATES, NAME_SEX

GEOCODED_CUSTOMERS = sheets_sql.GEOCODED
CUSTOMERS_WITH_INDICATORS = sheets_sql.WITH_INDICATORS

AGE_SEX_ESTIMATES = f"""
SELECT e_annee_naissance, 0.9::DOUBLE AS e_p_5ans, indice_conf_age, e_top_age_ok, e_age, {NAME_SEX} AS e_sexe,
       c_insee, c_iris, c_qualite_iris, civilite, codgeo, complement_adrs, complement_nom, cp, e_age_geo,
       e_age_prenom, id, pays, prenom, 'NA' AS sexe, ville
FROM {ESTIMATES}"""


def _series_sql(series: str, *sheets: str, figure: str = "value") -> str:
    def build_sheet_sql(sheet: str) -> str:
        summary_sql, order_by = sheets_sql.SHEETS[sheet]
        return f"""
SELECT '{sheet}' AS sheet, label::VARCHAR AS label, '{series}' AS series, {figure}::DOUBLE AS value, pos
FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS pos FROM ({summary_sql}) s(label, value))"""

    return "\nUNION ALL ".join(map(build_sheet_sql, sheets))


_GEOCODE_ROWS = f"""{_series_sql("Counts", "count_by_title", "count_by_town", "count_by_commune")}
UNION ALL {_series_sql("Pourcentage", "share_by_sex", "share_by_town", "share_by_commune")}
UNION ALL {_series_sql("Femme", "sex_by_town")}
UNION ALL {_series_sql("Homme", "sex_by_town", figure="homme")}"""

_AGE_ROWS = _series_sql(
    "",
    "age_distribution",
    "mean_age_by_town",
    "age_band_distribution",
    "mean_age_by_sex",
)

_AREA_ROWS = f"""{_series_sql("", "mean_income_by_town", "income_quality_by_town")}
UNION ALL {_series_sql("", "housing_quality_by_commune", "single_parent_rate_by_commune")}
UNION ALL {_series_sql("", "housing_totals", "education_totals", "couple_totals")}"""

GEOCODE_REPORT = sheets_sql.SOURCE_CTES + _GEOCODE_ROWS
AGE_REPORT = f"{sheets_sql.SOURCE_CTES} SELECT * EXCLUDE (series) FROM ({_AGE_ROWS})"
AREA_REPORT = f"{sheets_sql.SOURCE_CTES} SELECT * EXCLUDE (series) FROM ({_AREA_ROWS})"

ALL_SHEETS = f"{_GEOCODE_ROWS} UNION ALL {_AGE_ROWS} UNION ALL {_AREA_ROWS}"
ALL_REPORTS = sheets_sql.SOURCE_CTES + ALL_SHEETS

_DELIVERY_STRING_COLUMNS = ", ".join(
    f"v['{name}'] AS {name}"
    for name in ("civilite", "prenom", "nom", "lieu_dit", "ville", "id_client")
)

DELIVERY_REPORTS = f"""
WITH table_entree AS (
    SELECT id, {_DELIVERY_STRING_COLUMNS},
           try_cast(if(regexp_full_match(v['cp'], ' *[+-]?[0-9]+([.]0*)? *'), v['cp'], NULL) AS INT) AS cp
    FROM (SELECT id, map(list(column_name), list(value)) AS v
          FROM ({STORED_VALUES}) WHERE table_name = 'entree_lot1' GROUP BY id))
SELECT * FROM ({ALL_REPORTS})"""
