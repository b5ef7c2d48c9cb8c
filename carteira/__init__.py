"""carteira: Spark jobs for a corporate health-insurance portfolio.

The package cleans raw extracts of insurers, plans, brokers, employers,
contracts, members and claims (silver), models them as dimensions, facts and
a monthly contract snapshot (gold), and answers commercial, actuarial and
statistical questions over that model. Every function builds a lazy Spark
DataFrame; nothing is pulled whole to the driver.

Sub-packages:

- ``functions``: column expressions (cleansing rules, domain rules, p-value tails).
- ``sources``: reading raw extracts, publishing and auditing stored tables.
- ``operators``: generic distributed building blocks (ordered numbering,
  ranks, quantiles, permutation tests, rank statistics, clustering).
- ``plans``: the warehouse model and the portfolio reports built on it.
- ``streaming``: incremental cleansing and running claim totals.
"""

DEFAULT_REF_DATE = "2025-06-30"

__all__ = ["DEFAULT_REF_DATE"]
