"""A small hand-built raw portfolio with the awkward rows every model fixture should have.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

from carteira.sources.raw import RAW_COLUMNS


def raw_tables(spark):
    rows = {
        "operadoras": [(1, "Operadora Um"), (2, "Operadora Dois"), (2, "Operadora Dois")],
        "planos": [(1010, "1", "Plano A", "Ambulatorial", "Enfermaria", "Sim", "R$ 100,00"),
                   (1020, "#2", "Plano B", "Hospitalar", None, "nao", "200.00")],
        "corretores": [(1, "Ana", "sul", "Júnior", "2025-05-31"), (2, "Bia", "Norte", "PLENO", "2025-06-30")],
        "empresas": [(1, "Empresa AAA Ltda", "Varejo", "Pequena", "São Paulo", "2020-01-01"),
                     (2, "EMPRESA BBB LTDA", "SAUDE", "GRANDE", "pará", "01/01/2020"),
                     (3, "EMPRESA CCC LTDA", "SAUDE", "MEDIA", "RJ", "2020-01-01")],
        # contract 10: 7 covered months in the window, premium 16,782.14; contract 11: no premium;
        # contract 12: reversed dates; contract 13: NULL end; contract 14: zero lives, ended 2025-06-15
        "contratos": [(10, "1", "1010", "1", "2024-11-20", "2024-12-01", "2025-12-01", 10, "R$ 16.782,14", "Ativo"),
                      (11, "2", "1020", "2", "2024-12-15", "2025-01-01", "2026-01-01", 5, None, "RENOVADO"),
                      (12, "2", "1020", "2", "2024-12-15", "2025-05-01", "2025-01-01", 5, "10,00", "ativo"),
                      (13, "3", "1020", None, "2024-12-15", "2025-01-01", None, 5, "10,00", "ativo"),
                      (14, "1", "1010", "1", "2024-06-01", "2024-06-15", "2025-06-15", 0, "500.00", "cancelado")],
        "beneficiarios": [(100, 10, 1, "feminino", "Titular", "1990-01-01", "2024-12-01", None),
                          (101, 10, 1, "M", "dependente", "2010-06-30", "2025-03-10", "2025-06-30"),
                          (102, 11, 2, None, "TITULAR", "1960-01-01", "2025-01-01", None),
                          (103, None, 3, "F", "TITULAR", None, None, None)],
        "utilizacao": [(1, "100", "2025-01-10", "Internação", "Clínica Geral", "1.431.446,60"),
                       (2, "#101", "10/02/2025", "PRONTO-SOCORRO", "pediatria", "100,00"),
                       (2, "#101", "10/02/2025", "PRONTO-SOCORRO", "pediatria", "100,00"),
                       (3, "999", "2025-02-01", "CONSULTA", None, "50.00"),
                       (4, "102", "2026-03-01", "EXAME", "CARDIOLOGIA", "70,00"),
                       (5, "103", "2025-03-01", "EXAME", "CARDIOLOGIA", None)],
    }
    # column types as delivered: numeric ids where the extract has them, text elsewhere
    numeric = {
        "operadoras": {"operadora_id": "bigint"},
        "planos": {"plano_id": "bigint"},
        "corretores": {"corretor_id": "bigint"},
        "empresas": {"empresa_id": "bigint"},
        "contratos": {"contrato_id": "bigint", "num_vidas": "int"},
        "beneficiarios": {"beneficiario_id": "bigint", "contrato_id": "bigint", "empresa_id": "bigint"},
        "utilizacao": {"evento_id": "bigint"},
    }
    out = {}
    for entity, data in rows.items():
        schema = ", ".join(f"{c} {numeric[entity].get(c, 'string')}" for c in RAW_COLUMNS[entity])
        out[entity] = spark.createDataFrame(data, schema)
    return out
