"""Enrichment pipeline that builds three enriched tables and eighteen report tables from customer data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.base import as_column
from quartier.functions.csv_text import whole_number
from quartier.operators import areas, demographics, reports
from quartier.operators.columns import normalize_columns, require_columns
from quartier.operators.demographics import GEOCODE_LINK_COLUMNS, AgeSexOptions
from quartier.operators.geocode import geocode, with_all_matches
from quartier.operators.layout import Layout
from quartier.plans.inputs import DATA_YEAR, Inputs
from quartier.sources.csv_export import cast_numbers_to_strings, write_csv
from quartier.sources.database import Database
from quartier.sources.ingest import LOADED, ingest_folder
from quartier.sources.run_log import RunLog
from quartier.sources.schemas import CUSTOMER_SCHEMA
from quartier.sources.store import Store
from quartier.sources.tables import TABLE_NAMES, Tables
from quartier.toolkit.concurrency import run_concurrently
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

GEOCODED_TABLE = "enriched_clients"
AGE_SEX_TABLE = "age_sexe_results"
AREA_PROFILE_TABLE = "enriched_clients_with_references"

# String columns in all three tables whose lengths vary enough to partition reads across database connections.
SPREAD_COLUMNS = ("civilite", "prenom", "ville")

# Each stage is a method of ``Enrichment``. Geocoding runs first, followed by three independent branches.
BRANCHES = (
    ("geocode_report",),
    ("estimate_age_sex", "age_report"),
    ("attach_area_profile", "area_report"),
)
STAGES = ("geocode_customers", *chain(*BRANCHES))

# Name of the customer table ingested from a data folder's CSV files.
DELIVERED_CUSTOMERS = "entree_lot1"


@dataclass(frozen=True)
class RunSettings:
    """Run configuration: estimation options, customer file layout and the reference year for report ages.

    ``estimates`` may reference columns by source name or by role.
    """

    estimates: AgeSexOptions = field(default_factory=AgeSexOptions)
    layout: Layout = Layout()
    report_year: int = reports.REPORT_YEAR


class Enrichment:
    """Enrichment pipeline. Each stage reads upstream results from the store, then writes and returns its output.

    The three enriched tables are also exported as CSV unless ``export`` is false. Each report is written in full
    under its stage name, and as two tables per sheet: ``<sheet>`` and ``<sheet>_detail``.
    """

    def __init__(
        self,
        customers: DataFrame,
        lookups: Tables,
        store: Store,
        settings: RunSettings | None = None,
    ):
        self.lookups = lookups
        self.store = store
        self.settings = settings or RunSettings()
        options = self.settings.estimates
        referenced_columns = [
            *options.needed_columns(),
            *filter(None, [options.shrink_by]),
        ]
        standardized_df = self.settings.layout.standardize(
            customers, keep=referenced_columns
        )
        self.customers = require_columns(
            standardized_df, options.needed_columns(), "the customer file"
        )

    def _save(self, table: str, df: DataFrame, export: bool) -> DataFrame:
        stored_df = self.store.replace(table, df)
        if export:
            self.store.export_csv(table)
        return stored_df

    def _to_report_on(self, table: str) -> DataFrame:
        return self.store.read(table)

    @scratch_scope()
    def _publish(
        self, report_name: str, sheets: Mapping[str, reports.Sheet], df: DataFrame
    ) -> DataFrame:
        spark = self.store.spark
        replace_table = self.store.replace

        def write_summaries() -> DataFrame:
            metrics_df = materialize(
                reports.compute_report_metrics(df, sheets.values()), "figures"
            )

            def write_sheet(name: str) -> DataFrame:
                return replace_table(name, sheets[name].of_figures(metrics_df))

            sheet_dfs = run_concurrently(
                spark, [partial(write_sheet, name) for name in sheets]
            )
            return replace_table(
                report_name, reports.to_long_format(dict(zip(sheets, sheet_dfs)))
            )

        def write_detail(name: str) -> None:
            replace_table(f"{name}_detail", df.selectExpr(*sheets[name].detail))

        return run_concurrently(
            spark, [write_summaries, *(partial(write_detail, name) for name in sheets)]
        )[0]

    def geocode_customers(self, export: bool = True) -> DataFrame:
        """Geocode customer addresses and write ``GEOCODED_TABLE``, keeping all columns if ``full_names`` is set."""
        lookups = self.lookups.open("postcodes", "neighbourhoods")
        if self.settings.layout.full_names:
            return self._save(
                GEOCODED_TABLE,
                with_all_matches(normalize_columns(self.customers), *lookups),
                export,
            )
        return self._save(GEOCODED_TABLE, geocode(self.customers, *lookups), export)

    def geocode_report(self) -> DataFrame:
        """Summarise ``GEOCODED_TABLE`` in seven sheets."""
        df = reports.with_title_sex(self._to_report_on(GEOCODED_TABLE))
        return self._publish("geocode_report", reports.GEOCODE_SHEETS, df)

    @scratch_scope()
    def estimate_age_sex(self, export: bool = True) -> DataFrame:
        """Estimate age and sex from the customers and ``GEOCODED_TABLE``, and write ``AGE_SEX_TABLE``."""
        geocoded_df = self.store.read(GEOCODED_TABLE, GEOCODE_LINK_COLUMNS)
        census, first_names = self.lookups.open("census", "first_names")
        df = demographics.estimate_age_sex(
            self.customers, geocoded_df, census, first_names, self.settings.estimates
        )
        return self._save(AGE_SEX_TABLE, df, export)

    def age_report(self) -> DataFrame:
        """Summarise ``AGE_SEX_TABLE`` in four sheets."""
        df = reports.with_report_age(
            self._to_report_on(AGE_SEX_TABLE), self.settings.report_year
        )
        return self._publish("age_report", reports.AGE_SHEETS, df)

    def attach_area_profile(self, export: bool = True) -> DataFrame:
        """Join the area indicators to ``GEOCODED_TABLE`` and write ``AREA_PROFILE_TABLE``."""
        geocoded_df = self.store.read(GEOCODED_TABLE)
        indicators = self.lookups.indicators
        stored_df = self._save(
            AREA_PROFILE_TABLE,
            areas.attach_area_profile(geocoded_df, indicators),
            export=False,
        )
        if export:
            export_df = areas.attach_area_profile(
                geocoded_df, cast_numbers_to_strings(indicators, but="codgeo")
            )
            write_csv(export_df, self.store.path("csv", AREA_PROFILE_TABLE))
        return stored_df

    def area_report(self) -> DataFrame:
        """Summarise ``AREA_PROFILE_TABLE`` in seven sheets."""
        return self._publish(
            "area_report", reports.AREA_SHEETS, self._to_report_on(AREA_PROFILE_TABLE)
        )

    def run(self, resume: bool = False, side_by_side: bool = False) -> DataFrame:
        """Run all stages and return each stage's successful attempt number and output row count.

        ``side_by_side`` runs the ``BRANCHES`` concurrently, so an error stops only its own branch instead of
        the whole run. ``resume`` skips stages logged as finished. Every other stage overwrites its partial
        output before a downstream stage reads it.
        """
        run_log = RunLog(self.store, asdict(self.settings), resume)

        def run_sequentially(stages: Sequence[str]) -> None:
            for stage in stages:
                if not run_log.finished(stage):
                    logger.info("attempt %d: running %s", run_log.attempt, stage)
                    run_log.finish(stage, getattr(self, stage)().count())

        if side_by_side:
            run_sequentially(STAGES[:1])
            run_concurrently(
                self.store.spark,
                [partial(run_sequentially, branch) for branch in BRANCHES],
            )
        else:
            run_sequentially(STAGES)
        stage_results = [
            (stage, pos, *run_log.finished(stage))
            for pos, stage in enumerate(STAGES, start=1)
        ]
        return create_literal_df(
            self.store.spark,
            stage_results,
            "stage string, pos int, attempt int, n_rows bigint",
        )

    def all_reports(self) -> DataFrame:
        """Union the three stored reports. Only the geocoding report has a non-empty ``series``."""
        age_area_df = (
            self.store.read("age_report")
            .union(self.store.read("area_report"))
            .withColumn("series", F.lit(""))
        )
        return self.store.read("geocode_report").union(age_area_df)


class DatabaseEnrichment(Enrichment):
    """Pipeline that also overwrites the three enriched tables in a database and reads them back for reporting."""

    def __init__(
        self, database: Database, tables: Tables, store: Store, settings: RunSettings
    ):
        super().__init__(tables.customers, tables, store, settings)
        self.database = database

    def _save(self, table: str, df: DataFrame, export: bool) -> DataFrame:
        stored_df = super()._save(table, df, export)
        self.database.replace(table, stored_df)
        return stored_df

    def _to_report_on(self, table: str) -> DataFrame:
        return materialize(
            self.database.read(self.store.spark, table, spread_by=SPREAD_COLUMNS), table
        )


def _cast_to_customer_schema(table: DataFrame, postcode_col: str | None) -> DataFrame:
    """Override inferred types: cast the postcode to integer and all other columns except ``id`` to string."""
    overrides = {"id": F.col("id")} | (
        {postcode_col.lower(): whole_number(postcode_col)} if postcode_col else {}
    )
    return table.select(
        [
            overrides.get(name, as_column(name).cast("string")).alias(name)
            for name in table.columns
        ]
    )


def enrich_folder(
    spark: SparkSession,
    folder: str,
    output: str | None,
    settings: RunSettings,
    lookups: Tables | None = None,
    **table_names: str,
) -> DataFrame:
    """Ingest a folder of CSV files, enrich its customers, and return the rows of all eighteen report sheets.

    Ingested tables are written to the ``<output>/loaded`` store and results to the ``output`` store, overwriting
    those of any previous run. Lookup tables are also read from the folder unless ``lookups`` is provided.
    ``table_names`` maps roles to table names (see ``Tables``). If the customer file is missing or fails to load,
    the pipeline runs on an empty customer table; the file's ingestion status gives the reason.
    """
    output_store = Store(spark, output)
    staging_store = Store(spark, output_store.path("loaded"))
    loaded_tables = {
        status.table_name
        for status in ingest_folder(folder, staging_store, replace=True)
        if status.status == LOADED
    }

    def read_loaded_table(name: str) -> DataFrame:
        if name not in loaded_tables:
            raise LookupError(f"no file of {folder} was loaded as '{name}'")
        return staging_store.read(name)

    customer_table = (TABLE_NAMES | table_names)["customers"]
    if customer_table in loaded_tables:
        customers = _cast_to_customer_schema(
            staging_store.read(customer_table), settings.layout.roles.cp
        )
    else:
        logger.warning(
            "no file of %s was loaded as '%s', so there are no customers",
            folder,
            customer_table,
        )
        customers = create_literal_df(spark, [], CUSTOMER_SCHEMA)
        settings = RunSettings()
    enrichment = Enrichment(
        customers,
        lookups or Tables(spark, read_loaded_table, **table_names),
        output_store,
        settings,
    )
    enrichment.run(side_by_side=True)
    return enrichment.all_reports()


def enrich_database(
    spark: SparkSession,
    database: Database,
    output: str | None,
    settings: RunSettings,
    resume: bool = False,
    **table_names: str,
) -> DataFrame:
    """Enrich the customers in a database using its lookup tables, and return the rows of all report sheets.

    Each input table is read once, partitioned by ``id`` range. The three enriched tables are overwritten in the
    database, and all results are written to the ``output`` store.
    """

    def read_table(name: str) -> DataFrame:
        return materialize(database.read(spark, name, split_on="id"), "input")

    store = Store(spark, output)
    with scratch_scope():
        enrichment = DatabaseEnrichment(
            database, Tables(spark, read_table, **table_names), store, settings
        )
        enrichment.run(resume)
    return enrichment.all_reports()


def publish_results(store: Store, database: Database) -> None:
    """Overwrite the three enriched tables in a relational database with those from the store."""
    for table in (GEOCODED_TABLE, AGE_SEX_TABLE, AREA_PROFILE_TABLE):
        database.replace(table, store.read(table))


def create_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_year: int = DATA_YEAR,
) -> Enrichment:
    """Create an enrichment pipeline for the customers in ``data_dir``."""
    tables = Tables.in_folder(spark, data_dir)
    settings = RunSettings(AgeSexOptions(current_year=current_year))
    return Enrichment(tables.customers, tables, Store(spark, output), settings)


def _run_geocoding_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    current_year: int = DATA_YEAR,
) -> Enrichment:
    enrichment = create_enrichment(spark, data_dir, output, current_year)
    enrichment.geocode_customers(export=False)
    return enrichment


def geocode_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add commune and neighbourhood codes and a match grade to customers; store and export the result."""
    return create_enrichment(spark, data_dir, output).geocode_customers()


def geocode_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the counts and shares of geocoded customers by title, sex, town and commune."""
    return _run_geocoding_stage(spark, data_dir, output).geocode_report()


def estimate_age_sex(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_year: int = DATA_YEAR,
) -> DataFrame:
    """Estimate sex, age and birth year from first name and neighbourhood; store and export the result."""
    return _run_geocoding_stage(
        spark, data_dir, output, current_year
    ).estimate_age_sex()


def age_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the customer distribution by age and by age band, and mean age by town and by sex."""
    enrichment = _run_geocoding_stage(spark, data_dir, output)
    enrichment.estimate_age_sex(export=False)
    return enrichment.age_report().drop("series")


def attach_area_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join all area indicators to the geocoded customers; store and export the result."""
    return _run_geocoding_stage(spark, data_dir, output).attach_area_profile()


def area_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish income, housing, education and household metrics for the areas where customers live."""
    enrichment = _run_geocoding_stage(spark, data_dir, output)
    enrichment.attach_area_profile(export=False)
    return enrichment.area_report().drop("series")


def full_enrichment_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    current_year: int = DATA_YEAR,
) -> DataFrame:
    """Run the pipeline end to end on the archived drop folder, from CSV ingestion to the eighteen report sheets."""
    inputs = Inputs.in_folder(spark, data_dir)
    output = Store(spark, output).location
    settings = RunSettings(AgeSexOptions(current_year=current_year))
    with scratch_scope():
        return enrich_folder(
            spark,
            inputs.drop_folder(),
            output,
            settings,
            inputs,
            customers=DELIVERED_CUSTOMERS,
        )
