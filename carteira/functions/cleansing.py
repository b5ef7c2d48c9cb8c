"""Cleansing rules for raw text columns, as Spark column expressions.

All rules are NULL-safe and never raise under ANSI mode: unreadable input
becomes NULL through the ``try_*`` functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented letters folded to their plain letter: the A, E, I, O, U and C forms
# used in Portuguese, upper case then lower case, aligned with FOLD_PLAIN.
FOLD_ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç"
FOLD_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUCaaaaaeeeeiiiiooooouuuuc"

# Accepted date layouts, tried in this order; the first full, strict match wins.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy")

# Brazilian state names (already accent-folded and upper-cased) and their codes.
STATE_CODES = {
    "ACRE": "AC",
    "ALAGOAS": "AL",
    "AMAPA": "AP",
    "AMAZONAS": "AM",
    "BAHIA": "BA",
    "CEARA": "CE",
    "DISTRITO FEDERAL": "DF",
    "ESPIRITO SANTO": "ES",
    "GOIAS": "GO",
    "MARANHAO": "MA",
    "MATO GROSSO": "MT",
    "MATO GROSSO DO SUL": "MS",
    "MINAS GERAIS": "MG",
    "PARA": "PA",
    "PARAIBA": "PB",
    "PARANA": "PR",
    "PERNAMBUCO": "PE",
    "PIAUI": "PI",
    "RIO DE JANEIRO": "RJ",
    "RIO GRANDE DO NORTE": "RN",
    "RIO GRANDE DO SUL": "RS",
    "RONDONIA": "RO",
    "RORAIMA": "RR",
    "SANTA CATARINA": "SC",
    "SAO PAULO": "SP",
    "SERGIPE": "SE",
    "TOCANTINS": "TO",
}

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_text(c: str | Column) -> Column:
    """Fold accents, trim the ends and upper-case. Inner spaces are kept.

    Only texts with letters of several bytes are looked through for accents, which takes longer than all the rest.
    """
    text = _col(c).cast("string")
    plain = F.when(F.octet_length(text) == F.char_length(text), text)
    return F.upper(F.trim(plain.otherwise(F.translate(text, FOLD_ACCENTED, FOLD_PLAIN))))


def normalize_code(c: str | Column) -> Column:
    """Trim and upper-case, keeping accents (status, member type)."""
    return F.upper(F.trim(_col(c)))


def parse_date(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First of ``formats`` that matches the whole text strictly, else NULL.

    A text is only read by formats that have its separators: a failed reading takes far longer than a good one.
    """
    text = _col(c).cast("string")
    return F.coalesce(*[F.when(_separated_like(text, fmt), F.try_to_date(text, fmt)) for fmt in formats])


def _separated_like(text: Column, fmt: str) -> Column:
    """Whether ``text`` has the separators of ``fmt``, counted from the side on which fields have two digits each.

    A year may have more digits than four; other fields may not.
    """
    year = fmt.find("yyyy")
    places = [(i + 1 if i < year else i - len(fmt), ch) for i, ch in enumerate(fmt) if not ch.isalnum()]
    return reduce(and_, [text.substr(place, 1) == ch for place, ch in places], F.lit(True))


def parse_id(c: str | Column) -> Column:
    """Delete every non-digit character and read the rest as a 64-bit number.

    ``#0042`` gives 42 and ``12.0`` gives 120; an empty remainder gives NULL.
    """
    digits = F.regexp_replace(_col(c).cast("string"), "[^0-9]", "")
    return digits.try_cast("bigint")


def parse_money(c: str | Column) -> Column:
    """Read Brazilian or plain money text as decimal(18,2), rounding half up.

    ``R$`` and the spaces after it are dropped. When a comma is present, dots
    are thousands separators and the comma is the decimal point; otherwise a
    dot is the decimal point. Unreadable text gives NULL.
    """
    raw = _col(c).cast("string")
    text = F.trim(F.when(raw.contains("R$"), F.regexp_replace(raw, r"R\$\s*", "")).otherwise(raw))
    text = F.when(
        text.contains(","),
        F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit(".")),
    ).otherwise(text)
    return text.try_cast(MONEY_TYPE)


def recode_sex(c: str | Column) -> Column:
    """FEMININO becomes F and MASCULINO becomes M; other values trimmed and upper-cased."""
    code = normalize_code(c)
    return (
        F.when(code == "FEMININO", F.lit("F"))
        .when(code == "MASCULINO", F.lit("M"))
        .otherwise(code)
    )


def recode_state(c: str | Column) -> Column:
    """Replace a folded state name by its two-letter code; other values pass through."""
    names = F.create_map(*[F.lit(x) for kv in STATE_CODES.items() for x in kv])
    value = _col(c)
    return F.coalesce(F.try_element_at(names, value), value)


def as_long(c: str | Column) -> Column:
    """Keep an id column as given, typed as a 64-bit integer."""
    return _col(c).try_cast("bigint")


def as_int(c: str | Column) -> Column:
    """Keep an integer column as given, typed as a 32-bit integer."""
    return _col(c).try_cast("int")


# The same rules in DuckDB SQL, as templates over one column expression ``{x}``;
# used by the reference SQL that tests compare the Spark jobs with.
FOLD_SQL = f"upper(trim(translate(CAST({{x}} AS VARCHAR), '{FOLD_ACCENTED}', '{FOLD_PLAIN}')))"
CODE_SQL = "upper(trim(CAST({x} AS VARCHAR)))"
ID_SQL = "TRY_CAST(regexp_replace(CAST({x} AS VARCHAR), '[^0-9]', '', 'g') AS BIGINT)"
DATE_SQL = (
    "coalesce("
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END, "
    "CASE WHEN regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d-%m-%Y') AS DATE) END, "
    "CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)"
)
MONEY_SQL = (
    "TRY_CAST(CASE WHEN contains(trim(regexp_replace({x}, 'R\\$\\s*', '', 'g')), ',') "
    "THEN replace(replace(trim(regexp_replace({x}, 'R\\$\\s*', '', 'g')), '.', ''), ',', '.') "
    "ELSE trim(regexp_replace({x}, 'R\\$\\s*', '', 'g')) END AS DECIMAL(18,2))"
)
SEX_SQL = ("CASE upper(trim({x})) WHEN 'FEMININO' THEN 'F' WHEN 'MASCULINO' THEN 'M' "
           "ELSE upper(trim({x})) END")
STATE_SQL = ("CASE {x} " + " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in STATE_CODES.items())
             + " ELSE {x} END")
