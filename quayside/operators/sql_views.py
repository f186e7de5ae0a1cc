"""DuckDB SQL for the shared steps, used by tests to check the Spark operators.

The statements run over the tables registered as views under their own names. They state
the same rules as the DataFrame code in another engine, so a test can compare the two.
"""

from __future__ import annotations

# Columns of the berthings export table, in table order (the tie-break among versions
# compares them in this order).
BERTHING_EXPORT_COLUMNS = [
    "IDAtracacao", "CDTUP", "IDBerco", "Berco", "Porto_Atracacao",
    "Apelido_Instalacao_Portuaria", "Complexo_Portuario", "Tipo_da_Autoridade_Portuaria",
    "Data_Atracacao", "Data_Chegada", "Data_Desatracacao", "Data_Inicio_Operacao",
    "Data_Termino_Operacao", "Ano", "Mes", "Tipo_de_Operacao",
    "Tipo_de_Navegacao_da_Atracacao", "Nacionalidade_do_Armador", "No_do_IMO", "Municipio",
    "UF", "Regiao_Geografica", "Localidade", "source_file",
]

# Strict export timestamp parse in DuckDB; {c} is the column.
TIMESTAMP_PARSE_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), "
    "'[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND substr(trim({c}), 18, 2) < '60' "
    "THEN CAST(try_strptime(trim({c}), '%d/%m/%Y %H:%M:%S') AS TIMESTAMP) END"
)

# File year of an export file name.
FILE_YEAR_SQL = "TRY_CAST(regexp_extract({c}, '([0-9]{{4}})', 1) AS INTEGER)"

_ORDER_COLUMNS = ", ".join(
    f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in BERTHING_EXPORT_COLUMNS)

# Current berthings: the winning version per IDAtracacao with n_rows and n_versions.
CURRENT_BERTHINGS_SQL = f"""
berthings_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY IDAtracacao ORDER BY
      {FILE_YEAR_SQL.format(c='source_file')} DESC NULLS LAST,
      {TIMESTAMP_PARSE_SQL.format(c='Data_Desatracacao')} DESC NULLS LAST,
      Data_Desatracacao DESC NULLS LAST, {_ORDER_COLUMNS}) AS _rn,
    count(*) OVER (PARTITION BY IDAtracacao) AS n_rows
  FROM berthings
),
berthing_versions AS (
  SELECT IDAtracacao, count(*) AS n_versions FROM (SELECT DISTINCT * FROM berthings)
  GROUP BY IDAtracacao
),
current_berthings AS (
  SELECT r.* EXCLUDE (_rn), v.n_versions
  FROM berthings_ranked r JOIN berthing_versions v USING (IDAtracacao)
  WHERE r._rn = 1
)"""

_PARSED_TIMESTAMPS = ",\n    ".join(
    f"{TIMESTAMP_PARSE_SQL.format(c=c)} AS {c}"
    for c in ["Data_Chegada", "Data_Atracacao", "Data_Inicio_Operacao",
              "Data_Termino_Operacao", "Data_Desatracacao"])

# Parsed current berthings: timestamps replaced by TIMESTAMP values, source_year added.
PARSED_CURRENT_BERTHINGS_SQL = CURRENT_BERTHINGS_SQL + f""",
current_parsed_ts AS (
  SELECT * REPLACE (
    {_PARSED_TIMESTAMPS}),
    {FILE_YEAR_SQL.format(c='source_file')} AS source_year
  FROM current_berthings
),
current_parsed AS (
  SELECT *,
    abs(date_diff('second', Data_Chegada, Data_Atracacao)) AS TEsperaAtracacao_s,
    abs(date_diff('second', Data_Chegada, Data_Inicio_Operacao)) AS TEsperaInicioOp_s,
    abs(date_diff('second', Data_Inicio_Operacao, Data_Termino_Operacao)) AS TOperacao_s,
    abs(date_diff('second', Data_Chegada, Data_Desatracacao)) AS TEsperaDesatracacao_s,
    abs(date_diff('second', Data_Atracacao, Data_Desatracacao)) AS TAtracado_s,
    abs(date_diff('second', Data_Atracacao, Data_Termino_Operacao)) AS TEstadia_s
  FROM current_parsed_ts
)"""

# Current cargo (one row per IDCarga) with parsed tons.
CURRENT_CARGO_SQL = """
current_cargo AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY IDCarga ORDER BY source_file) AS _rn
    FROM cargo) WHERE _rn = 1
),
cargo_tons AS (
  SELECT c.* EXCLUDE (_rn),
    CASE WHEN regexp_full_match(trim(Peso_Liquido), '[0-9]+(,[0-9]+)?')
         THEN TRY_CAST(replace(trim(Peso_Liquido), ',', '.') AS DOUBLE) END AS tons
  FROM current_cargo c
)"""

# Current cargo dated by its current berthing's operation start (any file year).
DATED_CARGO_SQL = PARSED_CURRENT_BERTHINGS_SQL + "," + CURRENT_CARGO_SQL + """,
dated_cargo AS (
  SELECT c.*, CAST(year(b.Data_Inicio_Operacao) AS INTEGER) AS Ano,
    CAST(month(b.Data_Inicio_Operacao) AS INTEGER) AS Mes,
    b.CDTUP AS berthing_CDTUP, b.Localidade AS berthing_Localidade, b.UF AS berthing_UF,
    b.IDAtracacao IS NOT NULL AS has_current_berthing
  FROM cargo_tons c LEFT JOIN current_parsed b ON c.IDAtracacao = b.IDAtracacao
)"""

# Every berthings export row (repeats included) with parsed timestamps and source_year.
PARSED_ROWS_SQL = f"""
parsed_rows AS (
  SELECT * REPLACE (
    {_PARSED_TIMESTAMPS}),
    {FILE_YEAR_SQL.format(c='source_file')} AS source_year
  FROM berthings
)"""

# The vessel number when valid: seven digits after trimming, not all zeros.
VESSEL_SQL = ("CASE WHEN regexp_full_match(trim(No_do_IMO), '[0-9]{7}') "
              "AND trim(No_do_IMO) <> '0000000' THEN trim(No_do_IMO) END")

# Duration text HH:MM:SS of a seconds value {s} (NULL stays NULL).
DURATION_TEXT_SQL = ("CASE WHEN {s} IS NOT NULL THEN printf('%02d:%02d:%02d', {s} // 3600, "
                     "({s} % 3600) // 60, {s} % 60) END")

# Enriched cargo: every cargo row of a file year that has berthing rows, matched to the
# berthing rows of the same id and file year.
ENRICHED_CARGO_SQL = f"""
enrich_parents AS (
  SELECT IDAtracacao, {FILE_YEAR_SQL.format(c='source_file')} AS source_year,
    CAST(year({TIMESTAMP_PARSE_SQL.format(c='Data_Inicio_Operacao')}) AS INTEGER)
      AS Ano_Inicio_Operacao,
    CAST(month({TIMESTAMP_PARSE_SQL.format(c='Data_Inicio_Operacao')}) AS INTEGER)
      AS Mes_Inicio_Operacao
  FROM berthings
),
enriched_cargo AS (
  SELECT c.*, p.Ano_Inicio_Operacao, p.Mes_Inicio_Operacao FROM (
    SELECT *, {FILE_YEAR_SQL.format(c='source_file')} AS source_year FROM cargo) c
  LEFT JOIN enrich_parents p ON p.IDAtracacao = c.IDAtracacao AND p.source_year = c.source_year
  WHERE c.source_year IN (SELECT source_year FROM enrich_parents)
)"""
