"""A hand-made berthing and cargo set with worked-out expectations.

Ids 1-5 come from the 2021 export and 6-9 from the 2023 export; there is no 2022 berthing
file. The rows cover padding, junk, impossible dates, reversed events, durations over 99 hours,
a year boundary and NULL localities. All values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BERTHING_COLUMNS = ["IDAtracacao", "CDTUP", "IDBerco", "Data_Chegada", "Data_Atracacao",
                    "Data_Inicio_Operacao", "Data_Termino_Operacao", "Data_Desatracacao",
                    "Localidade", "UF", "Regiao_Geografica", "source_file"]

BERTHING_ROWS = [
    (1, "T00001", "B000001", "05/03/2021 08:00:00", "05/03/2021 10:30:15",
     "05/03/2021 11:00:00", "06/03/2021 12:00:00", "06/03/2021 13:00:00",
     "Ceará", "Ceará", "Nordeste", "2021Atracacao.txt"),
    (2, "T00001", "B000001", "10/03/2021 12:00:00", "10/03/2021 11:00:00",
     "10/03/2021 13:00:00", "15/03/2021 16:04:05", "15/03/2021 17:00:00",
     "Nordeste", "Bahia", "Nordeste", "2021Atracacao.txt"),
    (3, "T00002", "B000002", "31/12/2021 22:00:00", "31/12/2021 23:00:00",
     "01/01/2022 01:00:00", "01/01/2022 01:00:00", "01/01/2022 02:00:00",
     "Brasil", "São Paulo", "Sudeste", "2021Atracacao.txt"),
    (4, "T00002", "B000002", "  01/06/2021 00:00:00 ", "01/06/2021 00:00:59", None, "n/a",
     "31/06/2021 00:00:00", "Sul", "Paraná", "Sul", "2021Atracacao.txt"),
    (5, "T00003", "B000003", "02/06/2021 00:00:00", "02/06/2021 01:00:00", None, None, None,
     None, None, None, "2021Atracacao.txt"),
    (6, "T00001", "B000001", "01/03/2023 00:00:00", "01/03/2023 01:00:00",
     "01/03/2023 02:00:00", "01/03/2023 05:00:00", "01/03/2023 06:00:00",
     "Ceará", "Ceará", "Nordeste", "2023Atracacao.txt"),
    (7, "T00001", "B000001", None, "02/03/2023 00:00:00", "02/03/2023 01:00:00",
     "02/03/2023 02:00:00", "02/03/2023 03:00:00", "Ceará", "Ceará", "Nordeste",
     "2023Atracacao.txt"),
    (8, "T00001", "B000004", "01/04/2023 00:00:00", "01/04/2023 00:30:00", None, None, None,
     "Nordeste", "Bahia", "Nordeste", "2023Atracacao.txt"),
    (9, "T00003", "B000003", "01/05/2023 00:00:00", None, None, None, None,
     "Ceará", "Ceará", "Nordeste", "2023Atracacao.txt"),
]

# id -> the six durations in definition order
EXPECTED_DURATIONS = {
    1: ("02:30:15", "03:00:00", "25:00:00", "29:00:00", "26:29:45", "25:29:45"),
    2: ("01:00:00", "01:00:00", "123:04:05", "125:00:00", "126:00:00", "125:04:05"),
    3: ("01:00:00", "03:00:00", "00:00:00", "04:00:00", "03:00:00", "02:00:00"),
    4: ("00:00:59", None, None, None, None, None),
    5: ("01:00:00", None, None, None, None, None),
    6: ("01:00:00", "02:00:00", "03:00:00", "06:00:00", "05:00:00", "04:00:00"),
    7: (None, None, "01:00:00", None, "03:00:00", "02:00:00"),
    8: ("00:30:00", None, None, None, None, None),
    9: (None, None, None, None, None, None),
}

CARGO_COLUMNS = ["IDCarga", "IDAtracacao", "Origem", "Destino", "CDMercadoria", "Sentido",
                 "Peso_Liquido", "source_file"]

CARGO_ROWS = [
    (100, 1, "T00001", "X0001", "0001", "Embarcados", "10,5", "2021Carga.txt"),
    (101, 1, "T00001", "X0001", "0001", "Embarcados", "2", "2021Carga.txt"),
    (102, 3, "T00002", "T00001", "0002", "Desembarcados", "ND", "2021Carga.txt"),
    (103, 4, "T00002", "X0002", "0002", "Desembarcados", None, "2021Carga.txt"),
    (104, 999, "T00002", "X0002", "0003", "Embarcados", "0", "2021Carga.txt"),
    (105, None, "T00003", "X0003", "0003", "Embarcados", " 7 ", "2021Carga.txt"),
    (106, 6, "T00001", "X0003", "0001", "Embarcados", "1,25", "2021Carga.txt"),
    (200, 1, "T00001", "X0001", "0001", "Embarcados", "3", "2022Carga.txt"),
    (300, 6, "T00001", "X0001", "0001", "Desembarcados", "4,0", "2023Carga.txt"),
]

# IDCarga -> (Ano_Inicio_Operacao, Mes_Inicio_Operacao) after same-file-year enrichment;
# 200 is dropped because 2022 has no berthing file.
EXPECTED_ENRICHMENT = {
    100: (2021, 3), 101: (2021, 3), 102: (2022, 1), 103: (None, None), 104: (None, None),
    105: (None, None), 106: (None, None), 300: (2023, 3),
}

# (Localidade, Ano, Mes) -> (Numero_Atracoes, literal variation, same-month variation,
#  mean wait, mean stay)
EXPECTED_REPORT = {
    ("Brasil", 2021, 12): (1, -3, 0, 3600.0, 7200.0),
    ("Ceará", 2021, 3): (1, -3, 0, 9015.0, 91785.0),
    ("Ceará", 2023, 3): (2, -2, 1, 3600.0, 10800.0),
    ("Nordeste", 2021, 3): (1, -3, 0, 3600.0, 450245.0),
    ("Nordeste", 2023, 4): (1, -3, 1, 1800.0, None),
}


def berthings(spark: SparkSession) -> DataFrame:
    schema = ", ".join(f"{c} {'bigint' if c == 'IDAtracacao' else 'string'}"
                       for c in BERTHING_COLUMNS)
    return spark.createDataFrame(BERTHING_ROWS, schema)


def cargo(spark: SparkSession) -> DataFrame:
    schema = ", ".join(f"{c} {'bigint' if c in ('IDCarga', 'IDAtracacao') else 'string'}"
                       for c in CARGO_COLUMNS)
    return spark.createDataFrame(CARGO_ROWS, schema)
