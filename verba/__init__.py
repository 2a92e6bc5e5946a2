"""verba: a Spark-native audit of public spending.

Landed open-government JSON (legislators, expense claims, company records,
budget amendments, sanction registers, contracts and civil servants) is
validated and flattened (bronze), cleaned into typed tables (silver),
modelled as a star schema (gold) and audited by deterministic rules that
score every legislator at once.
"""

__version__ = "0.1.0"
