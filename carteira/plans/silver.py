"""Silver cleansing jobs: one raw entity in, one clean table out, same grain.

Each job first drops rows identical in every raw column (before any
normalising, so spelling variants of the same record both survive), then
rewrites the listed columns in a single projection. The de-duplication is
the only shuffle; everything else stays inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from carteira.functions import cleansing as C
from carteira.sources.raw import RAW_COLUMNS


def _dedup(raw: DataFrame, entity: str) -> DataFrame:
    # Few rows have copies: tasks send them on as they read them, instead of holding all they read to look for copies first.
    columns = RAW_COLUMNS[entity]
    return raw.select(*columns).repartition(*columns).dropDuplicates()


def clean_insurers(raw: DataFrame) -> DataFrame:
    """Insurers: numeric ids from text, folded names."""
    df = _dedup(raw, "operadoras")
    return df.select(
        C.parse_id("operadora_id").alias("operadora_id"),
        C.fold_text("operadora_nome").alias("operadora_nome"),
    )


def clean_plans(raw: DataFrame) -> DataFrame:
    """Plans: folded descriptive text, insurer id from text, price per life as money."""
    df = _dedup(raw, "planos")
    return df.select(
        C.as_long("plano_id").alias("plano_id"),
        C.parse_id("operadora_id").alias("operadora_id"),
        C.fold_text("plano_nome").alias("plano_nome"),
        C.fold_text("segmentacao").alias("segmentacao"),
        C.fold_text("acomodacao").alias("acomodacao"),
        C.fold_text("coparticipacao").alias("coparticipacao"),
        C.parse_money("preco_vida_mes").alias("preco_vida_mes"),
    )


def clean_brokers(raw: DataFrame) -> DataFrame:
    """Brokers: folded name, region and seniority; hiring date parsed."""
    df = _dedup(raw, "corretores")
    return df.select(
        C.as_long("corretor_id").alias("corretor_id"),
        C.fold_text("corretor_nome").alias("corretor_nome"),
        C.fold_text("regiao").alias("regiao"),
        C.fold_text("senioridade").alias("senioridade"),
        C.parse_date("data_admissao").alias("data_admissao"),
    )


def clean_employers(raw: DataFrame) -> DataFrame:
    """Employers: folded text, states as two-letter codes, relationship start date parsed."""
    df = _dedup(raw, "empresas")
    return df.select(
        C.as_long("empresa_id").alias("empresa_id"),
        C.fold_text("empresa_nome").alias("empresa_nome"),
        C.fold_text("setor").alias("setor"),
        C.fold_text("porte").alias("porte"),
        C.recode_state(C.fold_text("uf")).alias("uf"),
        C.parse_date("data_inicio_relacionamento").alias("data_inicio_relacionamento"),
    )


def clean_contracts(raw: DataFrame) -> DataFrame:
    """Contracts: ids from text, three dates, monthly premium as money, status trimmed upper-case."""
    df = _dedup(raw, "contratos")
    return df.select(
        C.as_long("contrato_id").alias("contrato_id"),
        C.parse_id("empresa_id").alias("empresa_id"),
        C.parse_id("plano_id").alias("plano_id"),
        C.parse_id("corretor_id").alias("corretor_id"),
        C.parse_date("data_venda").alias("data_venda"),
        C.parse_date("vigencia_inicio").alias("vigencia_inicio"),
        C.parse_date("vigencia_fim").alias("vigencia_fim"),
        C.as_int("num_vidas").alias("num_vidas"),
        C.parse_money("valor_mensal").alias("valor_mensal"),
        C.normalize_code("status").alias("status"),
    )


def clean_members(raw: DataFrame) -> DataFrame:
    """Members: sex recoded, member type trimmed upper-case, three dates parsed."""
    df = _dedup(raw, "beneficiarios")
    return df.select(
        C.as_long("beneficiario_id").alias("beneficiario_id"),
        C.as_long("contrato_id").alias("contrato_id"),
        C.as_long("empresa_id").alias("empresa_id"),
        C.recode_sex("sexo").alias("sexo"),
        C.normalize_code("tipo_beneficiario").alias("tipo_beneficiario"),
        C.parse_date("data_nascimento").alias("data_nascimento"),
        C.parse_date("data_adesao").alias("data_adesao"),
        C.parse_date("data_cancelamento").alias("data_cancelamento"),
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Claims: member id from text, event date parsed, folded type and specialty, amount as money."""
    df = _dedup(raw, "utilizacao")
    return claims_columns(df)


def claims_columns(df: DataFrame, *more: Column) -> DataFrame:
    """The claim cleansing projection alone, with ``more`` columns of the raw rows beside it."""
    return df.select(
        C.as_long("evento_id").alias("evento_id"),
        C.parse_id("beneficiario_id").alias("beneficiario_id"),
        C.parse_date("data_evento").alias("data_evento"),
        C.fold_text("tipo_evento").alias("tipo_evento"),
        C.fold_text("especialidade").alias("especialidade"),
        C.parse_money("valor_sinistro").alias("valor_sinistro"),
        *more,
    )


# Raw entity -> cleansing job.
CLEANERS = {
    "operadoras": clean_insurers,
    "planos": clean_plans,
    "corretores": clean_brokers,
    "empresas": clean_employers,
    "contratos": clean_contracts,
    "beneficiarios": clean_members,
    "utilizacao": clean_claims,
}


def _sql(template: str, col: str) -> str:
    return template.format(x=col) + f" AS {col}"


# Reference SQL (DuckDB) of the seven cleansing jobs, as common table
# expressions over the raw tables registered under their own names.
SILVER_SQL = {
    "silver_operadoras": f"""SELECT {_sql(C.ID_SQL, 'operadora_id')}, {_sql(C.FOLD_SQL, 'operadora_nome')}
        FROM (SELECT DISTINCT * FROM operadoras)""",
    "silver_planos": f"""SELECT CAST(plano_id AS BIGINT) AS plano_id, {_sql(C.ID_SQL, 'operadora_id')},
        {_sql(C.FOLD_SQL, 'plano_nome')}, {_sql(C.FOLD_SQL, 'segmentacao')}, {_sql(C.FOLD_SQL, 'acomodacao')},
        {_sql(C.FOLD_SQL, 'coparticipacao')}, {_sql(C.MONEY_SQL, 'preco_vida_mes')}
        FROM (SELECT DISTINCT * FROM planos)""",
    "silver_corretores": f"""SELECT CAST(corretor_id AS BIGINT) AS corretor_id, {_sql(C.FOLD_SQL, 'corretor_nome')},
        {_sql(C.FOLD_SQL, 'regiao')}, {_sql(C.FOLD_SQL, 'senioridade')}, {_sql(C.DATE_SQL, 'data_admissao')}
        FROM (SELECT DISTINCT * FROM corretores)""",
    "silver_empresas": f"""SELECT CAST(empresa_id AS BIGINT) AS empresa_id, {_sql(C.FOLD_SQL, 'empresa_nome')},
        {_sql(C.FOLD_SQL, 'setor')}, {_sql(C.FOLD_SQL, 'porte')},
        {C.STATE_SQL.format(x=C.FOLD_SQL.format(x='uf'))} AS uf, {_sql(C.DATE_SQL, 'data_inicio_relacionamento')}
        FROM (SELECT DISTINCT * FROM empresas)""",
    "silver_contratos": f"""SELECT CAST(contrato_id AS BIGINT) AS contrato_id, {_sql(C.ID_SQL, 'empresa_id')},
        {_sql(C.ID_SQL, 'plano_id')}, {_sql(C.ID_SQL, 'corretor_id')}, {_sql(C.DATE_SQL, 'data_venda')},
        {_sql(C.DATE_SQL, 'vigencia_inicio')}, {_sql(C.DATE_SQL, 'vigencia_fim')},
        CAST(num_vidas AS INTEGER) AS num_vidas, {_sql(C.MONEY_SQL, 'valor_mensal')}, {_sql(C.CODE_SQL, 'status')}
        FROM (SELECT DISTINCT * FROM contratos)""",
    "silver_beneficiarios": f"""SELECT CAST(beneficiario_id AS BIGINT) AS beneficiario_id,
        CAST(contrato_id AS BIGINT) AS contrato_id, CAST(empresa_id AS BIGINT) AS empresa_id,
        {_sql(C.SEX_SQL, 'sexo')}, {_sql(C.CODE_SQL, 'tipo_beneficiario')}, {_sql(C.DATE_SQL, 'data_nascimento')},
        {_sql(C.DATE_SQL, 'data_adesao')}, {_sql(C.DATE_SQL, 'data_cancelamento')}
        FROM (SELECT DISTINCT * FROM beneficiarios)""",
    "silver_utilizacao": f"""SELECT CAST(evento_id AS BIGINT) AS evento_id, {_sql(C.ID_SQL, 'beneficiario_id')},
        {_sql(C.DATE_SQL, 'data_evento')}, {_sql(C.FOLD_SQL, 'tipo_evento')}, {_sql(C.FOLD_SQL, 'especialidade')},
        {_sql(C.MONEY_SQL, 'valor_sinistro')}
        FROM (SELECT DISTINCT * FROM utilizacao)""",
}
