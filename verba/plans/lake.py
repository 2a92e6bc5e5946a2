"""All tables of one audit, derived lazily from a landing folder.

A ``Lake`` turns landed payloads into bronze, silver and gold tables on
first use and hands the same DataFrame to every consumer, so one query plan
parses each payload once. Stored silver or gold tables can be supplied in
place of derived ones (see :meth:`Lake.with_tables`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.plans import activity, gold, rules, silver
from verba.sources import payloads
from verba.operators.materialize import materialize
from verba.sources.landing import distinct_files, never_landed, read_landing


class Lake:
    """Landing folder -> bronze -> silver -> gold -> rules, each built once."""

    def __init__(self, spark: SparkSession, landing_dir: str | None, ano: int | None = None, landed_before=None,
                 landed_from=None, exclude_paths: DataFrame | None = None):
        """``ano`` keeps one reference year of expenses before every later step.

        ``landed_before`` / ``landed_from`` restrict the landed files by
        ``landed_at``; ``exclude_paths`` (column ``path``) drops files
        already processed. Without a ``landing_dir`` there are only the tables
        given to :meth:`with_tables`, and all others are empty.
        """
        self.spark = spark
        self.landing_dir = landing_dir
        self.ano = ano
        self.landed_before = landed_before
        self.landed_from = landed_from
        self.exclude_paths = exclude_paths
        self._tables: dict[str, DataFrame] = {}
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **tables: DataFrame) -> "Lake":
        """Uses stored tables (by silver or gold name) instead of deriving them."""
        self._tables.update(tables)
        return self

    def _stored(self, name: str, build):
        if name in self._tables:
            return self._tables[name]
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # Landing and bronze -------------------------------------------------

    def landing(self, table: str) -> DataFrame:
        return self._stored(f"landing:{table}", lambda: self._read_landing(table))

    def _read_landing(self, table: str) -> DataFrame:
        if self.landing_dir is None:
            return never_landed(self.spark, table)
        df = read_landing(self.spark, self.landing_dir, table)
        if self.landed_before is not None:
            df = df.where(F.col("landed_at") < F.lit(self.landed_before).cast("timestamp"))
        if self.landed_from is not None:
            df = df.where(F.col("landed_at") >= F.lit(self.landed_from).cast("timestamp"))
        if self.exclude_paths is not None:
            df = df.join(self.exclude_paths.select("path").distinct(), "path", "left_anti")
        return df

    def bronze(self, table: str) -> DataFrame:
        """Flattened records of every landed row; restart copies are not removed.

        Fine for keyed or distinct tables, where copies collapse anyway.
        """
        return self._stored(f"bronze:{table}", lambda: payloads.FLATTENERS[table](self.landing(table)))

    def bronze_files(self, table: str) -> DataFrame:
        """Flattened records with each landed file counted once."""
        return self._stored(
            f"bronze_files:{table}", lambda: payloads.FLATTENERS[table](distinct_files(self.landing(table))))

    def with_records(self, *tables: str) -> "Lake":
        """Flattens these feeds once and stores their records; all later tables read those."""
        for table in tables:
            records = materialize(self.bronze_files(table), "records")
            self.with_tables(**{f"bronze:{table}": records, f"bronze_files:{table}": records})
        return self

    def landed_until(self, desde, *tables: str) -> "Lake":
        """The same audit as if these feeds had no file landed at ``desde`` or later."""
        earlier = Lake(self.spark, self.landing_dir, ano=self.ano, landed_before=desde)
        for table in tables:
            records = self.bronze_files(table).where(F.col("landed_at") < F.lit(desde).cast("timestamp"))
            earlier.with_tables(**{f"bronze:{table}": records, f"bronze_files:{table}": records})
        return earlier

    def validation(self, table: str) -> DataFrame:
        return payloads.validation(distinct_files(self.landing(table)), table)

    # Silver --------------------------------------------------------------

    @cached_property
    def silver_expenses_all(self) -> DataFrame:
        """Cleaned expenses, materialised once in the checkpoint folder.

        Every gold table, aggregate and rule reads them, so the landed JSON is
        parsed once per run and the lineage of later stages starts here.
        """
        if "silver_expenses" in self._tables:
            return self._tables["silver_expenses"]
        return materialize(silver.silver_expenses(self.bronze("ceap_pages")), "silver-expenses")

    @cached_property
    def silver_expenses(self) -> DataFrame:
        """Cleaned expenses; with ``ano`` set, only that reference year."""
        df = self.silver_expenses_all
        return df if self.ano is None else df.where(F.col("ano_referencia") == F.lit(int(self.ano)))

    @cached_property
    def silver_legislators(self) -> DataFrame:
        return self._stored("silver_legislators", lambda: silver.silver_legislators(self.bronze("roster_pages")))

    @cached_property
    def silver_companies(self) -> DataFrame:
        return self._stored("silver_companies", lambda: silver.silver_companies(self.bronze("company_files")))

    @cached_property
    def silver_partners(self) -> DataFrame:
        return self._stored("silver_partners", lambda: silver.silver_partners(self.bronze("company_files")))

    @cached_property
    def silver_amendments(self) -> DataFrame:
        return self._stored("silver_amendments", lambda: silver.silver_amendments(self.bronze("amendment_pages")))

    @cached_property
    def silver_sanctions(self) -> DataFrame:
        return self._stored("silver_sanctions",
                            lambda: silver.silver_sanctions(self.bronze_files("sanction_pages")))

    @cached_property
    def silver_contracts(self) -> DataFrame:
        return self._stored("silver_contracts", lambda: silver.silver_contracts(self.bronze("contract_pages")))

    @cached_property
    def silver_servants(self) -> DataFrame:
        return self._stored("silver_servants", lambda: silver.silver_servants(self.bronze("servant_pages")))

    def silver(self, name: str) -> DataFrame:
        return getattr(self, name)

    # Gold ----------------------------------------------------------------

    @cached_property
    def dim_legislator(self) -> DataFrame:
        return self._stored("dim_legislator", lambda: gold.dim_legislator(self.silver_legislators))

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self._stored("dim_supplier", lambda: gold.dim_supplier(self.silver_expenses))

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._stored("dim_category", lambda: gold.dim_category(self.silver_expenses))

    @cached_property
    def fact_expenses(self) -> DataFrame:
        return self._stored("fact_expenses", lambda: gold.fact_expenses(
            self.silver_expenses, self.dim_legislator, self.dim_supplier, self.dim_category))

    @cached_property
    def expense_detail(self) -> DataFrame:
        return gold.expense_detail(self.fact_expenses, self.dim_legislator, self.dim_supplier, self.dim_category)

    # Expenses on natural keys for the rules and reports --------------------

    @cached_property
    def supplier_names(self) -> DataFrame:
        """One name per supplier id (null included), from its earliest expense."""
        if "dim_supplier" in self._tables:
            return self._tables["dim_supplier"].select("cnpj_cpf_fornecedor", "nome_fornecedor")
        return gold.supplier_names(self.silver_expenses)

    @cached_property
    def rostered_expenses(self) -> DataFrame:
        """Expenses of rostered legislators on natural keys, without supplier names."""
        return gold.rostered_expenses(self.silver_expenses, self.silver_legislators)

    # Aggregates and rules -----------------------------------------------

    def with_supplier_sums(self) -> "Lake":
        """Adds the expenses up per legislator and supplier once; rules and reports on totals read the sums."""
        return self.with_tables(spending=materialize(activity.supplier_sums(self.silver_expenses), "supplier-sums"))

    @cached_property
    def spending(self) -> DataFrame:
        """What totals are taken from: the expenses, or their stored sums."""
        return self._stored("spending", lambda: self.silver_expenses)

    @cached_property
    def rostered_spending(self) -> DataFrame:
        """The part of ``spending`` that belongs to rostered legislators."""
        if "spending" in self._tables:
            return gold.rostered(self.spending, self.silver_legislators)
        return self.rostered_expenses

    @cached_property
    def supplier_activity(self) -> DataFrame:
        return activity.supplier_activity(self.spending)

    @cached_property
    def supplier_worklist(self) -> DataFrame:
        return activity.supplier_worklist(self.silver_expenses)

    @cached_property
    def outlier_baseline(self) -> DataFrame:
        # Over every cleaned expense (the fact holds exactly those rows).
        return rules.outlier_baseline(self.silver_expenses)

    @cached_property
    def rule_concentration(self) -> DataFrame:
        return rules.rule_concentration(self.rostered_spending, names=self.supplier_names)

    @cached_property
    def rule_outlier_invoice(self) -> DataFrame:
        return rules.rule_outlier_invoice(self.rostered_expenses, self.outlier_baseline, names=self.supplier_names)

    @cached_property
    def rule_new_supplier(self) -> DataFrame:
        return rules.rule_new_supplier(self.supplier_activity, self.silver_companies, self.supplier_names)

    @cached_property
    def rule_capital_mismatch(self) -> DataFrame:
        return rules.rule_capital_mismatch(self.supplier_activity, self.silver_companies, self.supplier_names)

    @cached_property
    def rule_ceis(self) -> DataFrame:
        return rules.rule_ceis(self.supplier_activity, self.silver_sanctions, self.supplier_names)

    @cached_property
    def rule_cnep(self) -> DataFrame:
        return rules.rule_cnep(self.supplier_activity, self.silver_sanctions, self.supplier_names)

    @property
    def rules(self) -> list[DataFrame]:
        return [self.rule_concentration, self.rule_outlier_invoice, self.rule_new_supplier,
                self.rule_capital_mismatch, self.rule_ceis, self.rule_cnep]

    @cached_property
    def all_alerts(self) -> DataFrame:
        return rules.all_alerts(self.rules)

    @cached_property
    def risk_score(self) -> DataFrame:
        return rules.risk_score(self.all_alerts, self.silver_legislators)
