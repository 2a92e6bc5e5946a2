"""Spending by party, each expense under the party its legislator had on its date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verba.functions import blank_to_null, parse_int
from verba.operators import broadcast_if_small, first_by, last_by
from verba.sources.landing import RECORD_ORDER

MONEY = "decimal(18,2)"


def party_history(roster: DataFrame) -> DataFrame:
    """Every legislator's parties over time: ``deputado_id, sigla_partido, desde, ate``.

    ``roster`` holds all landed roster records. The last record of a day counts from that day until
    the next day with a record (``ate``, excluded). Before the first of them (``desde`` is null) the
    first record counts.
    """
    records = roster.select(
        parse_int("id", "bigint").alias("deputado_id"),
        blank_to_null("sigla_partido").alias("sigla_partido"),
        F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("desde"),
        *RECORD_ORDER,
    ).where(F.col("deputado_id").isNotNull())
    days = last_by(records, ["deputado_id", "desde"], RECORD_ORDER, ["sigla_partido"])
    first = first_by(records, ["deputado_id"], RECORD_ORDER, ["sigla_partido"])
    rows = days.unionByName(first.withColumn("desde", F.lit(None).cast("date")))
    following = F.lead("desde").over(Window.partitionBy("deputado_id").orderBy(F.col("desde").asc_nulls_first()))
    return rows.withColumn("ate", following)


def party_spending(expenses: DataFrame, roster: DataFrame) -> DataFrame:
    """Net spending, invoices and legislators per party and reference year.

    Expenses without a date count for their legislator's first party; legislators who are not on the
    roster, and records that name no party, under the null party.
    """
    daily = expenses.groupBy("deputado_id", "ano_referencia", "data_documento").agg(
        F.sum("valor_liquido").alias("valor"), F.count(F.lit(1)).alias("notas"))
    parties = broadcast_if_small(party_history(roster).withColumnRenamed("deputado_id", "_id"))
    day = F.coalesce("data_documento", F.lit("0001-01-01").cast("date"))
    then = (F.col("desde").isNull() | (F.col("desde") <= day)) & (F.col("ate").isNull() | (day < F.col("ate")))
    undated = F.col("data_documento").isNotNull() | F.col("desde").isNull()
    placed = daily.join(parties, (F.col("deputado_id") == F.col("_id")) & then & undated, "left")
    return placed.groupBy("sigla_partido", "ano_referencia").agg(
        F.sum("valor").cast(MONEY).alias("valor_total"),
        F.sum("notas").alias("qtd_notas"),
        F.count_distinct("deputado_id").alias("qtd_parlamentares"),
    )
