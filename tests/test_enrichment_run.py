"""End-to-end pipeline tests: output tables, reruns, failure handling and the CLI. All customer data is synthetic."""

from pathlib import Path

import pytest

from quartier import AgeSexOptions, RunSettings, Store, enrich_folder
from quartier.cli import main
from quartier.operators.census import BAND_AGES
from quartier.plans import enrichment, enrichment_sql
from tests.compare import assert_same_rows, run_sql

SETTINGS_2024 = RunSettings(AgeSexOptions(current_year=2024))

CUSTOMER_COLUMNS = "civilite,prenom,nom,lieu_dit,cp,ville,id_client"
INDICATORS = "rev,propr,locat,locat_hlm,et_niv0,et_niv1,et_niv2,tx_fammono,tx_coupsenf,tx_coupaenf"
QUALITY_INDEXES = "c_indice_qualite_rev,c_indice_qualite_logement"

CSV_FILES = {
    "Clients.csv": f"{CUSTOMER_COLUMNS}\nMme,Léa,A,Centre,01000,Bourg,1\nM.,Jean,B,,,Nulle,2\n",
    "refCP.csv": "Code_commune_INSEE,Nom_de_la_commune,Code_postal\n01053,BOURG,01000\n",
    "ref_iris.csv": "CODE_IRIS,LIB_IRIS,DEPCOM\n010530101,Centre,01053\n",
    "tbrefgeo.csv": f"codgeo,{','.join(BAND_AGES)}\n010530101,0,0,0,0,10.5,0,0,0,0\n",
    "table_prenoms.csv": "prenom,n1990\nLEA,5\nJEAN,\n",
    "maj_references.csv": f"codgeo,{INDICATORS},{QUALITY_INDEXES}\n010530101,21000.5,60\n",
}


def write_folder(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in contents.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def test_missing_columns_fail_run_before_enrichment(spark, tmp_path):
    folder = write_folder(
        tmp_path / "drop", {"table_entree.csv": "prenom,cp\nLéa,1000\n"}
    )
    with pytest.raises(ValueError, match="'ville'"):
        enrich_folder(spark, folder, str(tmp_path / "out"), SETTINGS_2024)
    assert not Store(spark, str(tmp_path / "out")).exists(enrichment.GEOCODED_TABLE)


def test_interrupted_run_resumes_from_incomplete_stage(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    pipeline = enrichment.create_enrichment(spark, odd_dir, output_dir)
    store = pipeline.store

    def fail_after_partial_write():
        store.replace(enrichment.AGE_SEX_TABLE, spark.range(3))
        raise InterruptedError

    pipeline.estimate_age_sex = fail_after_partial_write
    with pytest.raises(InterruptedError):
        pipeline.run()
    assert not store.exists("age_report")
    geocoded_files = store.read(enrichment.GEOCODED_TABLE).inputFiles()

    with pytest.raises(ValueError, match="other settings"):
        enrichment.create_enrichment(spark, odd_dir, output_dir, current_year=2030).run(
            resume=True
        )
    stages = (
        enrichment.create_enrichment(spark, odd_dir, output_dir)
        .run(resume=True)
        .collect()
    )
    assert [(row.stage, row.attempt) for row in stages] == list(
        zip(enrichment.STAGES, [1, 1, 2, 2, 2, 2])
    )
    assert store.read(enrichment.GEOCODED_TABLE).inputFiles() == geocoded_files
    assert_same_rows(
        store.read(enrichment.AGE_SEX_TABLE),
        run_sql(enrichment_sql.AGE_SEX_ESTIMATES, odd_dir),
    )
    assert_same_rows(
        store.read("age_report").drop("series"),
        run_sql(enrichment_sql.AGE_REPORT, odd_dir),
    )


def test_failed_stage_blocks_only_downstream_stages(spark, odd_dir):
    pipeline = enrichment.create_enrichment(spark, odd_dir)
    pipeline.lookups.census = pipeline.lookups.census.drop("age_0_5")
    with pytest.raises(ValueError, match="'age_0_5'"):
        pipeline.run(side_by_side=True)
    assert [
        pipeline.store.exists(t)
        for t in ("geocode_report", "age_report", "area_report")
    ] == [True, False, True]


def test_cli_lists_jobs_runs_job_and_reports_failed_files(
    spark, odd_dir, tmp_path, capsys
):
    assert main(["jobs"]) == 0 and "stream_edit_sessions" in capsys.readouterr().out
    assert (
        main(["job", "sex_rule_agreement", odd_dir, "--save", str(tmp_path / "result")])
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .groupBy()
        .sum("n_customers")
        .first()[0]
        == 400
    )
    folder = write_folder(tmp_path / "drop", {"good.csv": "a\n1\n", "empty.csv": ""})
    assert main(["ingest", folder, str(tmp_path / "store")]) == 1
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "empty.csv: the file has no header",
        "good.csv: 1 rows",
    ]
