"""Periods answered from monthly summaries, against exact figures. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from carteira.plans import employer_use

PERIODS = [("2024-01", "2024-03"), ("2024-03", "2024-12"), ("2023-01", "2023-02")]


def test_periods_from_summaries(spark):
    draw = random.Random(8)
    members = [(i, None if i == 5 else 1 if i < 3_000 else i % 9 + 2) for i in range(3_600)]
    claims = [(draw.randrange(3_650), dt.date(2024, 1, 1) + dt.timedelta(draw.randrange(366)) if i % 50 else None,
               Decimal(draw.randrange(-500, 10 ** 6)) / 100 if i % 20 else None) for i in range(40_000)]
    claims += [(3_001, dt.date(2023, 1, 5), None)]
    summaries = employer_use.monthly_use(
        spark.createDataFrame(claims, "beneficiario_id long, data_evento date, valor_sinistro decimal(18,2)"),
        spark.createDataFrame(members, "beneficiario_id long, empresa_id long"))
    exact = defaultdict(list)
    for member, day, amount in claims:
        employer = members[member][1] if day and member < len(members) else None
        for first, last in PERIODS if employer else []:
            if first <= f"{day:%Y-%m}" <= last:
                exact[employer, first, last].append((member, amount))
    found = employer_use.employer_use_by_period(summaries, PERIODS).collect()
    assert {tuple(r)[:3] for r in found} == set(exact)
    near = 0
    for row in found:
        rows = exact[tuple(row)[:3]]
        amounts = sorted(a for _, a in rows if a is not None)
        assert row["sinistros"] == len(rows)
        near += abs(row["membros"] / len({m for m, _ in rows}) - 1) <= 0.05
        for rank, value in ((0.5, row["mediana"]), (0.9, row["p90"])):
            if not amounts:
                assert value is None
                continue
            places = [i + 1 for i, a in enumerate(amounts) if a == value]
            slack = 0.02 * len(amounts) + 1
            assert places and places[0] - slack <= rank * len(amounts) <= places[-1] + slack
    assert near >= 0.95 * len(found)
