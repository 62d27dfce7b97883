import os

from geomart.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("corroboration_mart", "silver_incidents", "spearman_bootstrap", "land_incident_pages",
                     "stream_land_fire_payloads", "medallion_rebuild", "adhoc_sql"):
        assert expected in names
    assert "workspace" not in names


def test_run_sql_and_rebuild(spark, data_root, capsys):
    folder = os.path.join(data_root, "sf0.001")
    assert main(["run", "corroboration_rate", "--inputs", folder]) == 0
    assert "event_days" in capsys.readouterr().out
    assert main(["sql", "SELECT count(*) AS n FROM t", "--inputs", folder, "--table", "fire_landed"]) == 0
    n = spark.read.parquet(os.path.join(folder, "fire_landed.parquet")).count()
    assert f"|{n}|" in capsys.readouterr().out.replace(" ", "")
    assert main(["rebuild", "--inputs", folder, "--steps", "silver,gold"]) == 0
    assert "thermal_event_corroboration" in capsys.readouterr().out
