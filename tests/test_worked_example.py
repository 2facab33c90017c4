"""Nineteen made-up lines through load, build and every report, with the rows worked out by hand."""

from datetime import datetime as at

import pytest

from casetrace.plans import reports
from casetrace.plans.loading import write_staging
from casetrace.plans.model_build import write_case_model

LINES = """\
vf;vl;va;sus;conf;died;status;af;al;met;type;cs;ce;hn;ha;loc;arr;dep;tn;eff;ts;te;veff
Ana;Paz;1 Elm;05/03/2020 07:09;;20/03/2020 10:00;Muerte;A;One;;Beso;;;North;1 Oak;1987 Delphine Well;1/3/2020 8:00;1/3/2020 9:00;Manejo de la presion arterial;7;06/03/2020 08:00;;4
Ana;Paz;1 Elm;05/03/2020 07:09;;20/03/2020 10:00;Muerte;B;Two;;Beso;;;North;1 Oak;1987 Delphine Well;2/3/2020 8:00;2/3/2020 9:00;Oxigeno;8;07/03/2020 08:00;;3
Ana;Paz;1 Elm;5/3/2020 7:09;;20/03/2020 10:00;Muerte;C;Three;;Abrazo;;;North;1 Oak;;;;Oxigeno;8;08/03/2020 08:00;;3
Ana;Paz;1 Elm;05/03/2020 07:09;;20/03/2020 10:00;Muerte;D;Four;;Abrazo;;;North;1 Oak
Ben;Rio;2 Elm;01/04/2020 12:00;;;Suspendido;A;One;;Beso;;;South;2 Oak
Ben;Rio;2 Elm;01/04/2020 12:00;;;Suspendido;B;Two;;Beso;;;South;2 Oak
Ben;Rio;2 Elm;01/04/2020 12:00;;;Suspendido;C;Three;;Beso;;;South;2 Oak
Ben;Rio;2 Elm;01/04/2020 12:00;;;Suspendido;C;Three;;Beso;;;South;2 Oak
Cal;Sol;3 Elm;02/05/2020 09:30;;;En cuarentena;A;One;;;;;South;3 Oak;;;;Transfusiones de sangre;6;03/05/2020 08:00;;6
Cal;Sol;3 Elm;02/05/2020 09:30;;;En cuarentena;;;;;;;South;3 Oak;;;;Transfusiones de sangre;6;04/05/2020 08:00;;5
Dia;Luz;4 Elm;03/06/2020 18:45;;09/06/2020 01:00;;A;One;;;;;East;4 Oak;;;;Oxigeno;8;04/06/2020 08:00;;2
Eva;Mar;5 Elm;04/07/2020 06:00;;;Recuperado;;;;;;;;;;;;Oxigeno;8;05/07/2020 08:00;;9
Eva;Mar;6 Elm;04/07/2020 06:00;;;Recuperado
Fay;Oro;7 Elm;05/08/2020 11:15;;;Recuperado;D;Four;;Saludo;;;East;4 Oak;;;;Oxigeno;8;06/08/2020 08:00;;7
Fay;Oro;7 Elm;05/08/2020 11:15;;;Recuperado;;;;;;;East;4 Oak;;;;Antivirales;5;07/08/2020 08:00;;7
;;;;;;;;;;;;;West;5 Oak
Gus;Rey;8 Elm;06/09/2020 10:00;;;Recuperado;;;;;;;;;;;;Oxigeno;high;;;1
;;;;;;;;;;;;;;;;;;;;;;
""".splitlines()

COUNTS = {
    "victims": 8, "associates": 5, "hospitals": 6, "locations": 2, "treatments": 5,
    "contacts": 10, "admissions": 7, "visits": 2, "applications": 10,
}
VISITED = ("Ana", "Paz", at(2020, 3, 20, 10), "1987 Delphine Well", "Manejo de la presion arterial")
SORTED = {
    "deaths_by_hospital": [("North", "1 Oak", 1), ("East", "4 Oak", 0)],
    "effective_treatments": [("Cal", "Sol", "En cuarentena", "Transfusiones de sangre", 6)],
    "deceased_with_many_associates": [("Ana", "Paz", "1 Elm", 4)],
    "victims_by_contact_type": [("Ben", "Rio", 3)],
    "top_treatment_recipients": [("Ana", "Paz", 2), ("Eva", "Mar", 2), ("Dia", "Luz", 1), ("Fay", "Oro", 1)],
    "victims_with_n_applications": [("Cal", "Sol", "3 Elm"), ("Fay", "Oro", "7 Elm")],
    "isolated_inpatients": [("Fay", "Oro", "7 Elm", 1, 2)],
    "treatment_extremes": [("Ana", "Paz", 3, 3), ("Dia", "Luz", 6, 1)],
    "treatment_extremes_by_name": [("Ana", "Paz", 3), ("Dia", "Luz", 1)],
    "hospital_share": [("East", 2, 200 / 366), ("North", 1, 100 / 366), ("South", 4, 400 / 366)],
}
UNSORTED = {
    "deaths_by_location_and_treatment": [VISITED, VISITED],
    "suspicion_months": [
        ("Ana", "Paz", 3), ("Ben", "Rio", 4), ("Cal", "Sol", 5), ("Dia", "Luz", 6),
        ("Eva", "Mar", 7), ("Eva", "Mar", 7), ("Fay", "Oro", 8), (None, None, None),
    ],
    "top_contact_type_by_hospital": [("East", "Saludo", 1), ("North", "Abrazo", 2), ("South", "Beso", 6)],
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("example"))
    rows = [("casos_20200901.csv", number, line) for number, line in enumerate(LINES, 1)]
    load = write_staging(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{target}/load")
    summary = spark.read.parquet(load.summary).first()
    assert (summary.lines_read, summary.loaded, summary.rejected, summary.discarded) == (19, 16, 2, 1)
    counts = write_case_model(spark.read.parquet(load.staging), f"{target}/model")
    assert {r.table_name: r.row_count for r in counts.collect()} == COUNTS
    return f"{target}/model"


def flat(rows):
    return [round(value, 9) if isinstance(value, float) else value for row in rows for value in row]


@pytest.mark.parametrize("name", SORTED)
def test_sorted_reports(spark, model, name):
    assert flat(getattr(reports, name)(spark, model).collect()) == flat(SORTED[name])


@pytest.mark.parametrize("name", UNSORTED)
def test_unsorted_reports(spark, model, name):
    assert sorted(map(repr, map(tuple, getattr(reports, name)(spark, model).collect()))) == sorted(map(repr, UNSORTED[name]))
