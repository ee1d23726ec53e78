"""DuckDB SQL for the results of ``quartier.plans.steps.summarizing`` on its default columns."""

from quartier.plans.customer_base_sql import PROFILE_INDICATORS
from quartier.plans.inputs_sql import INDICATORS, LOCATED, MATCHES, TITLE_SEX
from quartier.plans.sheets_sql import (
    bands,
    counts,
    group_mean_sql,
    sex_crosstab_sql,
    shares,
    column_totals_sql,
)

_WITH_INDICATORS = f"{LOCATED} LEFT JOIN {INDICATORS} USING (codgeo)"

FIRST_NAME_COUNTS = counts("table_entree", "prenom")

COUNTRY_SHARES = shares("table_entree", "pays", "share")

RANKED_SURNAMES = f"""
SELECT *, row_number() OVER (ORDER BY counts DESC, nom) AS pos FROM ({counts("table_entree", "nom")})"""

ORDERED_POSTCODES = f"SELECT *, row_number() OVER (ORDER BY cp) AS pos FROM ({counts('table_entree', 'cp')})"

SEXES_BY_POSTCODE = sex_crosstab_sql(
    f"(SELECT cp, {TITLE_SEX} AS sexe FROM table_entree)", "cp"
)

MEAN_INCOME_BY_DEPT = group_mean_sql(_WITH_INDICATORS, "dept", "rev", "mean")

INDICATOR_TOTALS = column_totals_sql(
    _WITH_INDICATORS, "indicator", PROFILE_INDICATORS, "total"
)

DECLARED_AGE_BANDS = bands("table_entree", "age_declare")

TOWN_COUNT_DETAIL = f"SELECT ville, nom, prenom FROM {MATCHES}"
