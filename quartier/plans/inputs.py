"""Input tables of a data folder and the derived DataFrames that most jobs start from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from quartier.operators.demographics import (
    GEOCODE_LINK_COLUMNS,
    AgeSexOptions,
    with_age_and_sex,
)
from quartier.operators.geocode import BestMatch, geocode
from quartier.operators.profile import with_best_age_and_sex
from quartier.sources.archive import restore_csv_folder
from quartier.sources.drop_folder import CsvFile, inspect_folder
from quartier.sources.tables import Tables

# Reference year for the ages in a data folder.
DATA_YEAR = 2024

_GEOCODING_TABLES = ("customers", "postcodes", "neighbourhoods")
_AGE_LOOKUPS = ("census", "first_names")


class Inputs(Tables):
    """``Tables`` extended with the preprocessing steps shared by most jobs."""

    @cached_property
    def best_match(self) -> BestMatch:
        return BestMatch(*self.open("postcodes", "neighbourhoods"))

    def drop_folder(self) -> str:
        """Restore the archived drop folder to scratch space and return its path."""
        return restore_csv_folder(*self.open("csv_files", "csv_records"))

    def inspected_files(self) -> list[CsvFile]:
        return inspect_folder(self.spark, self.drop_folder())

    def located(self) -> DataFrame:
        """Return one row per customer, with the best-matching geocode."""
        self.open(*_GEOCODING_TABLES)
        return self.best_match(self.customers)

    def geocoded(self) -> DataFrame:
        """Return one row per customer and combination of postcode and neighbourhood matches."""
        customers_df, postcodes_df, neighbourhoods_df = self.open(*_GEOCODING_TABLES)
        return geocode(customers_df, postcodes_df, neighbourhoods_df)

    def people(self) -> DataFrame:
        """Return the ``located`` customers with their best available age and sex."""
        self.open(*_GEOCODING_TABLES, *_AGE_LOOKUPS)
        return with_best_age_and_sex(
            self.located(), self.census, self.first_names, DATA_YEAR
        )

    def geocode_links(self) -> DataFrame:
        """Select the ``geocoded`` columns required for age estimation."""
        return self.geocoded().select(*GEOCODE_LINK_COLUMNS)

    def estimates(self, **options) -> DataFrame:
        """Return the customers with age and sex estimated using the given ``AgeSexOptions``."""
        self.open(*_GEOCODING_TABLES, *_AGE_LOOKUPS)
        config = AgeSexOptions(current_year=DATA_YEAR, **options)
        return with_age_and_sex(
            self.customers, self.geocode_links(), self.census, self.first_names, config
        )

    def shrunk_estimates(self, group_column: str | None = None, **options) -> DataFrame:
        """Return ``estimates`` shrunk halfway to the group or global mean, with each customer's ID and town."""
        self.open(*_GEOCODING_TABLES, *_AGE_LOOKUPS)
        config = AgeSexOptions(
            current_year=DATA_YEAR, shrink=True, shrink_by=group_column, **options
        )
        required_columns = ("ville", group_column, *config.needed_columns())
        projected_df = self.customers.select(
            [name for name in self.customers.columns if name in required_columns]
        )
        return with_age_and_sex(
            projected_df, self.geocode_links(), self.census, self.first_names, config
        )
