"""Geo-demographic enrichment of French customer files on Apache Spark."""

from quartier.operators.areas import attach_area_profile
from quartier.operators.demographics import AgeSexOptions, estimate_age_sex
from quartier.operators.geocode import BestMatch, Roles, geocode
from quartier.operators.layout import Layout
from quartier.plans.enrichment import (
    Enrichment,
    RunSettings,
    enrich_database,
    enrich_folder,
)
from quartier.plans.erasure import enrich_and_keep, erase_clients
from quartier.sources.store import Store
from quartier.sources.tables import Tables

__all__ = [
    "AgeSexOptions",
    "BestMatch",
    "Enrichment",
    "Layout",
    "Roles",
    "RunSettings",
    "Store",
    "Tables",
    "attach_area_profile",
    "enrich_and_keep",
    "enrich_database",
    "enrich_folder",
    "erase_clients",
    "estimate_age_sex",
    "geocode",
]
