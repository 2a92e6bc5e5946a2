"""Jobs that maintain stored tables: landing, silver and gold rebuilds,
incremental merges and the full audit run.

Each returns a small status DataFrame (one row per table written); the table
data itself is written by executors and never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verba.plans import activity, gold, reports, rules, silver
from verba.operators import dense_key, stored_key
from verba.operators.materialize import materialize
from verba.operators.sizing import broadcast_if_small
from verba.plans.lake import Lake
from verba.sources import payloads, sinks
from verba.sources.landing import LANDING_TABLES, distinct_files

STATUS_SCHEMA = "table_name string, status string, row_count bigint"

# Silver table -> landing table it is built from.
SILVER_SOURCES = {
    "silver_legislators": "roster_pages",
    "silver_expenses": "ceap_pages",
    "silver_companies": "company_files",
    "silver_partners": "company_files",
    "silver_amendments": "amendment_pages",
    "silver_sanctions": "sanction_pages",
    "silver_contracts": "contract_pages",
    "silver_servants": "servant_pages",
}

# Keys of the silver tables that keep the first arrival per key.
SILVER_KEYS = {
    "silver_legislators": ["deputado_id"],
    "silver_expenses": ["cod_documento"],
    "silver_companies": ["cnpj"],
    "silver_amendments": ["codigo_emenda"],
    "silver_contracts": ["codigo_orgao", "numero"],
}


def land(spark: SparkSession, landing_dir: str, lake_dir: str, tables=LANDING_TABLES) -> DataFrame:
    """Appends accepted records to bronze tables and rejected files to quarantine.

    Safe to rerun: files already stored (by path) are not added again.
    """
    rows = []
    lake = Lake(spark, landing_dir)
    for t in tables:
        path = sinks.table_path(lake_dir, f"bronze/{t}")
        rows.append((f"bronze_{t}", "written", sinks.append_new(lake.bronze_files(t), path)))
        checks = _checked_without_records(lake, t, spark.read.parquet(path))
        rejects = checks.where(~F.col("valido")).select("path", "batch_id", "landed_at", "motivo")
        sinks.append_new(rejects, sinks.table_path(lake_dir, f"quarantine/{t}"))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def _checked_without_records(lake: Lake, table: str, records: DataFrame) -> DataFrame:
    """Shape check of the files that gave no record: the rejected ones, and empty pages.

    All others are known to be accepted, so no payload is parsed twice.
    """
    landed = lake.landing(table)
    silent = landed.select("path").distinct().join(records.select("path").distinct(), "path", "left_anti")
    few = broadcast_if_small(materialize(silent, "files-without-records"))
    files = landed.join(few, "path", "left_semi").dropDuplicates(["path"])
    return materialize(payloads.validation(files, table), "checked-files")


def build_silver(spark: SparkSession, landing_dir: str, silver_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuilds the eight silver tables from every landed file.

    A table whose feed has no accepted file is skipped and its stored version
    kept; a rejected file only loses its own records. Rejected files are
    written to ``<silver_dir>/_quarantine``.
    """
    lake = lake or Lake(spark, landing_dir)
    rows, has_files = [], {}
    for t in LANDING_TABLES:
        records = lake.with_records(t).bronze_files(t)
        checks = _checked_without_records(lake, t, records)
        rejects = checks.where(~F.col("valido")).select("tabela", "path", "batch_id", "landed_at", "motivo")
        sinks.append_new(rejects, sinks.table_path(silver_dir, f"_quarantine/{t}"))
        has_files[t] = not (records.isEmpty() and checks.where("valido").isEmpty())
    for name, source in SILVER_SOURCES.items():
        if not has_files[source]:
            rows.append((name, "skipped", None))
            continue
        df = lake.silver_expenses_all if name == "silver_expenses" else lake.silver(name)
        path = sinks.table_path(silver_dir, name)
        sinks.overwrite(df, path, order=silver.reading_order(name))
        rows.append((name, "written", spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def stored_lake(spark: SparkSession, landing_dir: str, silver_dir: str, ano: int | None = None) -> Lake:
    """A Lake whose silver tables come from ``silver_dir`` where stored."""
    lake = Lake(spark, landing_dir, ano=ano)
    stored = {}
    for name in SILVER_SOURCES:
        df = sinks.read_table(spark, sinks.table_path(silver_dir, name))
        if df is not None:
            stored[name] = df
    return lake.with_tables(**stored)


def build_gold(spark: SparkSession, lake: Lake, gold_dir: str, numbered: DataFrame | None = None) -> DataFrame:
    """Writes the three dimensions, then the fact built from them.

    A table whose source silver table is empty is skipped and the stored
    version kept. ``numbered`` holds the cleaned expenses with the fact's keys
    (``despesa_key``) where these are known; otherwise the fact is sorted to get them.
    """
    rows = []
    legislators_ok = lake.silver_legislators.limit(1).count() > 0
    expenses_ok = lake.silver_expenses.limit(1).count() > 0
    written = {}
    for name, ok, build in [
        ("dim_legislator", legislators_ok, lambda: lake.dim_legislator),
        ("dim_supplier", expenses_ok, lambda: lake.dim_supplier),
        ("dim_category", expenses_ok, lambda: lake.dim_category),
    ]:
        if not ok:
            rows.append((name, "skipped", None))
            continue
        path = sinks.table_path(gold_dir, name)
        sinks.overwrite(build(), path)
        written[name] = spark.read.parquet(path)
        rows.append((name, "written", written[name].count()))
    lake.with_tables(**written)
    if expenses_ok and "dim_legislator" in written:
        path = sinks.table_path(gold_dir, "fact_expenses")
        sinks.overwrite(gold.fact_expenses(lake.silver_expenses if numbered is None else numbered, written["dim_legislator"],
                                           written["dim_supplier"], written["dim_category"]), path)
        fact = spark.read.parquet(path)
        lake.with_tables(fact_expenses=fact)
        rows.append(("fact_expenses", "written", fact.count()))
    else:
        rows.append(("fact_expenses", "skipped", None))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


INVESTIGATE_COLUMNS = [
    "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf", "qtd_notas", "valor_total", "qtd_fornecedores",
    "qtd_alertas", "score_total", "nivel",
]


def audit_overview(lake: Lake, alerts: DataFrame) -> DataFrame:
    """Risk of every legislator with roster attributes and spending totals."""
    totals = activity.legislator_totals(lake.spending)
    names = lake.dim_legislator.select("deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf")
    out = rules.risk_score(alerts, lake.silver_legislators).join(names, "deputado_id", "left").join(totals, "deputado_id", "left")
    return out.select(
        "deputado_id", "nome_parlamentar", "sigla_partido", "sigla_uf",
        F.coalesce("qtd_notas", F.lit(0)).cast("bigint").alias("qtd_notas"),
        "valor_total",
        F.coalesce("qtd_fornecedores", F.lit(0)).cast("bigint").alias("qtd_fornecedores"),
        "qtd_alertas", "score_total", "nivel",
    )


def rule_status(spark: SparkSession, built: DataFrame) -> DataFrame:
    """Whether each rule could be checked, by the status of the rebuilt silver tables:
    sanction rules need a landed register, company rules a landed registry."""
    written = {r.table_name for r in built.where("status = 'written'").collect()}
    has_sanctions = "silver_sanctions" in written
    has_registry = "silver_companies" in written
    rows = [
        ("SPD-001", "checked"),
        ("SPD-002", "checked"),
        ("SUP-001", "checked" if has_registry else "not checked"),
        ("SUP-002", "checked" if has_registry else "not checked"),
        ("SUP-003", "checked" if has_sanctions else "not checked"),
        ("SUP-004", "checked" if has_sanctions else "not checked"),
    ]
    return spark.createDataFrame(rows, "code string, status string")


def investigate(spark: SparkSession, landing_dir: str, out_dir: str, ano: int | None = None) -> DataFrame:
    """Full audit: silver and gold from all landed files, the six rules for
    every legislator, risk, and the report sections, all written under
    ``out_dir``. Returns the per-legislator overview (read back from disk).
    """
    silver_dir = sinks.table_path(out_dir, "silver")
    built = build_silver(spark, landing_dir, silver_dir)
    lake = stored_lake(spark, landing_dir, silver_dir, ano=ano)
    # Expenses of all years, just stored in the fact's order, need no second sort.
    in_order = ano is None and not built.where("table_name = 'silver_expenses' and status = 'written'").isEmpty()
    numbered = stored_key(lake.silver_expenses, "despesa_key") if in_order else None
    build_gold(spark, lake, sinks.table_path(out_dir, "gold"), numbered)
    lake.with_supplier_sums()
    # Each rule runs once; alerts, summaries and risk read its stored rows.
    found = [materialize(rule, "rule") for rule in lake.rules]
    alerts = sinks.store(rules.all_alerts(found), sinks.table_path(out_dir, "alerts"))
    sections = {
        "profile": reports.legislator_profile(lake.dim_legislator),
        "summary": reports.financial_summary(lake.dim_legislator, lake.rostered_spending),
        "top_suppliers": reports.top_suppliers(lake.rostered_spending, lake.supplier_names),
        "partners": reports.supplier_partners(lake.rostered_spending, lake.silver_partners, lake.silver_companies),
        "paid_amendments": reports.paid_amendments(lake.dim_legislator, lake.silver_amendments),
        "alert_details": rules.alert_details(found),
        "rule_status": rule_status(spark, built),
    }
    for name, df in sections.items():
        sinks.overwrite(df, sinks.table_path(out_dir, f"reports/{name}"))
    overview_path = sinks.table_path(out_dir, "reports/overview")
    sinks.overwrite(audit_overview(lake, alerts), overview_path)
    return spark.read.parquet(overview_path)


# Tables read by range, and the column that names their rows.
ORDERED = {
    "silver_legislators": "deputado_id",
    "silver_expenses": "cod_documento",
    "silver_companies": "cnpj",
    "silver_amendments": "codigo_emenda",
    "fact_expenses": "despesa_key",
}


def ordered_tables(lake: Lake, out_dir: str) -> DataFrame:
    """Writes five tables in their reading order across all files; returns each row's place.

    Names or months that lie together are then in few files, whose statistics let a reader skip the rest.
    """
    out = None
    for name, key in ORDERED.items():
        table = getattr(lake, name)
        if name == "fact_expenses":
            # Its key already counts the rows in this order.
            placed = table.select(F.col(key).alias("posicao"), "*")
        else:
            placed = dense_key(table, "posicao", silver.reading_order(name))
        path = sinks.table_path(out_dir, name)
        sinks.overwrite(placed, path, order=["posicao"])
        if name == "silver_expenses":
            # The fact has the same rows in the same order, so it takes their numbers instead of sorting them again.
            numbered = lake.spark.read.parquet(path).withColumnRenamed("posicao", "despesa_key")
            lake.with_tables(fact_expenses=gold.fact_expenses(
                numbered, lake.dim_legislator, lake.dim_supplier, lake.dim_category))
        rows = lake.spark.read.parquet(path).select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("chave"), "posicao")
        out = rows if out is None else out.unionByName(rows)
    return out


# What each rule needs besides expenses, and rows of which register.
RULE_NEEDS = {
    "SPD-001": ("silver_legislators", None),
    "SPD-002": ("silver_legislators", None),
    "SUP-001": ("silver_companies", None),
    "SUP-002": ("silver_companies", None),
    "SUP-003": ("silver_sanctions", "CEIS"),
    "SUP-004": ("silver_sanctions", "CNEP"),
}


def audit_stored(spark: SparkSession, silver_dir: str, gold_dir: str, out_dir: str) -> DataFrame:
    """Reruns the six rules on stored tables alone; no landed file is read.

    Writes ``alerts`` and ``risk`` under ``out_dir``. Returns one row per rule: what it
    found, or that something it needs is absent or empty.
    """
    lake = Lake(spark, None)
    for folder, names in ((silver_dir, SILVER_SOURCES), (gold_dir, gold.GOLD_TABLES)):
        for name in names:
            table = sinks.read_table(spark, sinks.table_path(folder, name))
            if table is not None:
                lake.with_tables(**{name: table})
    alerts = sinks.store(lake.all_alerts, sinks.table_path(out_dir, "alerts"))
    sinks.overwrite(rules.risk_score(alerts, lake.silver_legislators), sinks.table_path(out_dir, "risk"))
    some_expenses = not lake.silver_expenses.isEmpty()
    checked = []
    for code, (needed, lista) in RULE_NEEDS.items():
        rows = lake.silver(needed) if lista is None else lake.silver(needed).where(F.col("lista") == lista)
        checked.append((code, some_expenses and not rows.isEmpty()))
    found = alerts.groupBy("code").agg(
        F.count(F.lit(1)).alias("alertas"),
        F.count_distinct("deputado_id").alias("parlamentares"),
        F.sum("score").alias("soma"),
    )
    status = spark.createDataFrame(checked, "code string, checked boolean").join(found, "code", "left")

    def counted(name: str, alias: str) -> Column:
        return F.when(F.col("checked"), F.coalesce(name, F.lit(0))).cast("bigint").alias(alias)

    return status.select(
        "code",
        F.when(F.col("checked"), "checked").otherwise("not_checked").alias("status"),
        counted("alertas", "qtd_alertas"),
        counted("parlamentares", "qtd_parlamentares"),
        counted("soma", "score_total"),
    )


def _null_safe_anti(new: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct()
    cond = [new[k].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    return new.join(s, cond, "left_anti")


def merge_landings(spark: SparkSession, landing_dir: str, lake_dir: str, desde) -> DataFrame:
    """Merges files landed at or after ``desde`` into stored silver tables.

    The stored tables are built first, when absent, from files landed before
    ``desde``. New files add rows only for keys not stored yet (the first
    arrival wins, and every stored file arrived earlier); partners and
    servants gain new distinct rows; sanctions gain every new entry. Merged
    file paths are recorded, so a rerun after a stop resumes without adding
    a file twice. Returns rows added and total rows per table.
    """
    silver_dir = sinks.table_path(lake_dir, "silver")
    state_path = sinks.table_path(lake_dir, "_merged_files")
    merged = sinks.read_table(spark, state_path)
    if merged is None:
        build_silver(spark, landing_dir, silver_dir, lake=Lake(spark, landing_dir, landed_before=desde))
        base = Lake(spark, landing_dir, landed_before=desde)
        seen = None
        for t in LANDING_TABLES:
            p = distinct_files(base.landing(t)).select("path", F.lit(t).alias("tabela"))
            seen = p if seen is None else seen.unionByName(p)
        seen.write.mode("overwrite").parquet(state_path)
        merged = spark.read.parquet(state_path)
    new_lake = Lake(spark, landing_dir, landed_from=desde, exclude_paths=merged)
    for t in LANDING_TABLES:
        rejects = new_lake.validation(t).where(~F.col("valido")).select(
            "tabela", "path", "batch_id", "landed_at", "motivo")
        sinks.append_new(rejects, sinks.table_path(silver_dir, f"_quarantine/{t}"))
    rows = []
    for name in SILVER_SOURCES:
        path = sinks.table_path(silver_dir, name)
        stored = sinks.read_table(spark, path)
        fresh = new_lake.silver_expenses_all if name == "silver_expenses" else new_lake.silver(name)
        if stored is None:
            added = fresh
        elif name in SILVER_KEYS:
            added = _null_safe_anti(fresh, stored, SILVER_KEYS[name])
        elif name == "silver_sanctions":
            # Entries are told apart by where they were landed, so a rerun adds none twice.
            added = _null_safe_anti(fresh, stored, ["landed_at", "batch_id", "seq", "pos"])
        else:
            added = _null_safe_anti(fresh.distinct(), stored, list(fresh.columns))
        added = materialize(added, "merge")
        n_added = added.count()
        if n_added:
            added.write.mode("append").parquet(path)
        total = spark.read.parquet(path).count() if sinks.read_table(spark, path) is not None else 0
        rows.append((name, n_added, total))
    done = None
    for t in LANDING_TABLES:
        p = distinct_files(new_lake.landing(t)).select("path", F.lit(t).alias("tabela"))
        done = p if done is None else done.unionByName(p)
    done.write.mode("append").parquet(state_path)
    return spark.createDataFrame(rows, "table_name string, inseridos bigint, total bigint")

