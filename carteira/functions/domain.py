"""Domain rules of the portfolio model, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: (inclusive upper age, label); ages above the last bound are "59+".
AGE_BANDS = (
    (18, "0-18"),
    (23, "19-23"),
    (28, "24-28"),
    (33, "29-33"),
    (38, "34-38"),
    (43, "39-43"),
    (48, "44-48"),
    (53, "49-53"),
    (58, "54-58"),
)
OLDEST_BAND = "59+"

EMERGENCY = "PRONTO-SOCORRO"

# Event type -> event group; any other type (NULL included) is ELETIVO.
EVENT_GROUPS = {
    "PRONTO-SOCORRO": "URGENCIA",
    "EXAME": "DIAGNOSTICO",
    "EXAME DE IMAGEM": "DIAGNOSTICO",
    "INTERNACAO": "HOSPITALAR",
    "CIRURGIA": "HOSPITALAR",
}
DEFAULT_EVENT_GROUP = "ELETIVO"

# Outpatient specialties whose emergency-room visits count as avoidable.
AVOIDABLE_ER_SPECIALTIES = (
    "CLINICA GERAL",
    "PEDIATRIA",
    "DERMATOLOGIA",
    "OFTALMOLOGIA",
    "GINECOLOGIA",
    "OTORRINOLARINGOLOGIA",
    "NUTRICAO",
    "ENDOCRINOLOGIA",
    "PSIQUIATRIA",
)

# Status values of a contract.
STATUS_ACTIVE, STATUS_RENEWED, STATUS_CANCELLED = "ATIVO", "RENOVADO", "CANCELADO"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer of a date; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def whole_months_between(later: str | Column, earlier: str | Column) -> Column:
    """Floor of Spark's month difference (whole when both days match or both are month ends)."""
    return F.floor(F.months_between(_col(later), _col(earlier))).cast("int")


def age_at(ref_date: str, birth: str | Column) -> Column:
    """Age in whole years at the reference date."""
    return F.floor(F.months_between(F.lit(ref_date).cast("date"), _col(birth)) / 12).cast("int")


def age_band(age: str | Column, bands=AGE_BANDS, oldest: str = OLDEST_BAND) -> Column:
    """Band label of an age; negative ages fall in the first band, NULL in the oldest."""
    a = _col(age)
    expr = None
    for upper, label in bands:
        expr = F.when(a <= upper, F.lit(label)) if expr is None else expr.when(a <= upper, F.lit(label))
    return expr.otherwise(F.lit(oldest))


def event_group(tipo: str | Column, groups=EVENT_GROUPS, default: str = DEFAULT_EVENT_GROUP) -> Column:
    """Event group of an event type."""
    t = _col(tipo)
    expr = None
    for name, group in groups.items():
        expr = F.when(t == name, F.lit(group)) if expr is None else expr.when(t == name, F.lit(group))
    return expr.otherwise(F.lit(default))


def avoidable_er(tipo: str | Column, especialidade: str | Column,
                 specialties=AVOIDABLE_ER_SPECIALTIES) -> Column:
    """True for an emergency visit in an outpatient specialty; NULLs give false."""
    return F.coalesce(
        (_col(tipo) == EMERGENCY) & _col(especialidade).isin(*specialties), F.lit(False)
    )


def short_code(empresa_nome: str | Column) -> Column:
    """The text between 'EMPRESA ' and ' LTDA' in an employer name; NULL for other forms."""
    return F.nullif(F.regexp_extract(_col(empresa_nome), r"EMPRESA\s+(.+?)\s+LTDA", 1), F.lit(""))


def month_label(d: str | Column) -> Column:
    """yyyy-MM label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def pct(num: Column, den: Column) -> Column:
    """num / den * 100 as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
