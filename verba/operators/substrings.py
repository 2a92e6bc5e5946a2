"""Which texts contain which other texts, without comparing each with each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.operators.materialize import materialize

#: Characters in the pieces by which texts are looked up.
PIECE = 3


def _pieces(text: str, length: int) -> Column:
    """Substrings of the given length from every start, shorter ones at the end of the text."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(starts, lambda at: F.substring(F.col(text), at, F.lit(length)))


def containing(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Different pairs ``text, part`` where the text contains the part literally.

    ``texts`` has a column ``text`` and ``parts`` a column ``part``. Texts are indexed by their
    pieces of up to three characters. Each part is looked up by the one of its pieces that the
    fewest texts hold, and only those texts are compared with it. Every text contains the empty
    part; nulls contain nothing and are contained in nothing. Meant for names and other short texts.
    """
    texts = materialize(texts.select("text").where("text is not null").distinct(), "searched-texts")
    parts = parts.select("part").where("part is not null").distinct()
    inner = F.filter(_pieces("part", PIECE), lambda piece: F.length(piece) == PIECE)
    short = F.length("part") <= PIECE
    sought = parts.select("part", F.explode(F.when(short, F.array("part")).otherwise(F.array_distinct(inner))).alias("piece"))
    every = F.flatten(F.array(F.array(F.lit("")), *(_pieces("text", n + 1) for n in range(PIECE))))
    index = texts.select("text", F.explode(F.array_distinct(every)).alias("piece"))
    holders = index.join(sought.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(
        F.count("*").alias("holders")
    )
    rarest = F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "piece"))
    lookup = sought.join(holders, "piece", "left").groupBy("part").agg(rarest.alias("rarest"))
    return (
        index.join(lookup.select("part", F.col("rarest.piece").alias("piece")), "piece")
        .where(F.col("text").contains(F.col("part")))
        .select("text", "part")
    )
