"""Pair each job that produces an exact result with its reference SQL query."""

from quartier.plans import (
    enrichment_sql,
    geocoding_sql,
    movements,
    sheets,
    sheets_sql,
)
from quartier.plans.steps import (
    estimating,
    estimating_sql,
    loading,
    loading_sql,
    matching,
    matching_sql,
    summarizing,
    summarizing_sql,
)

SHEETS_AND_STEPS = [
    (sheets.count_by_title, sheets_sql.COUNT_BY_TITLE),
    (sheets.count_by_town, sheets_sql.COUNT_BY_TOWN),
    (sheets.share_by_sex, sheets_sql.SHARE_BY_SEX),
    (sheets.sex_by_town, sheets_sql.SEX_BY_TOWN),
    (sheets.count_by_commune, sheets_sql.COUNT_BY_COMMUNE),
    (sheets.share_by_commune, sheets_sql.SHARE_BY_COMMUNE),
    (sheets.share_by_town, sheets_sql.SHARE_BY_TOWN),
    (sheets.age_distribution, sheets_sql.AGE_DISTRIBUTION),
    (sheets.mean_age_by_town, sheets_sql.MEAN_AGE_BY_TOWN),
    (sheets.age_band_distribution, sheets_sql.AGE_BAND_DISTRIBUTION),
    (sheets.mean_age_by_sex, sheets_sql.MEAN_AGE_BY_SEX),
    (sheets.mean_income_by_town, sheets_sql.MEAN_INCOME_BY_TOWN),
    (sheets.housing_totals, sheets_sql.HOUSING_TOTALS),
    (sheets.housing_quality_by_commune, sheets_sql.HOUSING_QUALITY_BY_COMMUNE),
    (sheets.education_totals, sheets_sql.EDUCATION_TOTALS),
    (sheets.single_parent_rate_by_commune, sheets_sql.SINGLE_PARENT_RATE_BY_COMMUNE),
    (sheets.couple_totals, sheets_sql.COUPLE_TOTALS),
    (sheets.income_quality_by_town, sheets_sql.INCOME_QUALITY_BY_TOWN),
    (loading.csv_scan, loading_sql.RAW_FIELDS),
    (loading.surrogate_id, loading_sql.NUMBERED_RECORDS),
    (loading.lowercase_columns, loading_sql.COLUMN_NAMES),
    (loading.infer_column_types, loading_sql.STORED_TYPES),
    (loading.create_if_absent, loading_sql.TABLE_COLUMNS),
    (loading.table_scan, loading_sql.CUSTOMERS),
    (loading.table_scan_columns, loading_sql.GEOCODE_LINKS),
    (loading.table_replace, geocoding_sql.BEST_GEOCODES),
    (loading.csv_sink, loading_sql.EXPORTED_GEOCODES),
    (matching.select_roles, matching_sql.ROLE_COLUMNS),
    (matching.split_full_name, matching_sql.SPLIT_NAMES),
    (matching.place_key, matching_sql.ADDRESS_KEYS),
    (matching.pad_commune_code, matching_sql.PADDED_CODES),
    (matching.join_commune, matching_sql.COMMUNE_MATCHES),
    (matching.join_iris, matching_sql.NEIGHBOURHOOD_MATCHES),
    (matching.iris_suffix, matching_sql.IRIS_SUFFIXES),
    (matching.geocode_quality, matching_sql.MATCH_GRADES),
    (matching.build_codgeo, matching_sql.AREA_CODES),
    (matching.join_area_indicators, matching_sql.INDICATOR_MATCHES),
    (estimating.require_columns, estimating_sql.REQUIRED_COLUMNS),
    (estimating.key_to_string, estimating_sql.GEOCODE_JOIN_KEYS),
    (estimating.join_customer_geo, estimating_sql.JOINED_GEOCODES),
    (estimating.lookup_area_age, estimating_sql.JOINED_AREA_AGES),
    (estimating.first_name_key, estimating_sql.FIRST_NAME_KEYS),
    (estimating.lookup_name_age, estimating_sql.FIRST_NAME_AGES),
    (estimating.blend_ages, estimating_sql.BLENDED_AGES),
    (estimating.declared_age, estimating_sql.DECLARED_AGES),
    (estimating.shrink_to_group_mean, estimating_sql.AGES_SHRUNK_BY_COMMUNE),
    (estimating.shrink_to_global_mean, estimating_sql.AGES_SHRUNK_TO_MEAN),
    (estimating.age_source_flag, estimating_sql.AGE_SOURCES),
    (estimating.birth_year, estimating_sql.BIRTH_YEARS),
    (estimating.confidence_final, estimating_sql.CONFIDENCE_LABELS),
    (estimating.constant_columns, estimating_sql.FIXED_COLUMNS),
    (estimating.output_projection, enrichment_sql.AGE_SEX_ESTIMATES),
    (estimating.estimate_sex, estimating_sql.ESTIMATED_SEXES),
    (estimating.sex_from_title, estimating_sql.TITLE_SEXES),
    (estimating.report_age, estimating_sql.REPORT_AGES),
    (estimating.age_band, estimating_sql.REPORT_AGE_BANDS),
    (summarizing.value_counts, summarizing_sql.FIRST_NAME_COUNTS),
    (summarizing.value_shares, summarizing_sql.COUNTRY_SHARES),
    (summarizing.sort_by_frequency, summarizing_sql.RANKED_SURNAMES),
    (summarizing.sort_by_key, summarizing_sql.ORDERED_POSTCODES),
    (summarizing.crosstab, summarizing_sql.SEXES_BY_POSTCODE),
    (summarizing.group_mean, summarizing_sql.MEAN_INCOME_BY_DEPT),
    (summarizing.column_totals, summarizing_sql.INDICATOR_TOTALS),
    (summarizing.band_counts, summarizing_sql.DECLARED_AGE_BANDS),
    (summarizing.report_detail, summarizing_sql.TOWN_COUNT_DETAIL),
]
