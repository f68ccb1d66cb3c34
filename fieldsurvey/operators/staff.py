"""Staff who are stored twice under differently spelled names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.functions import folded
from fieldsurvey.operators.locations import without_accents


def comparable_name(name: Column) -> Column:
    """A name in lower case, without accents or outer white space, its words one space apart."""
    return F.trim(F.regexp_replace(without_accents(F.lower(name)), r"(?U)\s+", " "))


def _pieces(rows: DataFrame, edits: int) -> DataFrame:
    """Each name cut into ``edits + 1`` pieces, as (length of the name, number of the piece, piece)."""
    length, n = F.char_length("name"), edits + 1
    start = lambda i: F.floor(length * i / n).cast("int")
    pieces = [F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring("name", start(i) + 1, start(i + 1) - start(i)).alias("text")) for i in range(n)]
    return rows.select("*", F.explode(F.array(*pieces)).alias("key"))


def _places_of_pieces(rows: DataFrame, edits: int) -> DataFrame:
    """What each piece of a name within ``edits`` changes of this one may be: a piece that no change touches moves by at most ``edits``."""
    n, moves = edits + 1, range(-edits, edits + 1)
    places = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(i).alias("piece"), F.lit(by).alias("by")) for longer in moves for i in range(n) for by in moves])
    length = F.char_length("name")
    other = length + F.col("at.longer")
    start = F.floor(other * F.col("at.piece") / n).cast("int")
    end = F.floor(other * (F.col("at.piece") + 1) / n).cast("int")
    by = F.col("at.by")
    placed = rows.select("*", F.explode(places).alias("at")).where((other >= 0) & (start + by >= 0) & (end + by <= length))
    key = F.struct(other.alias("length"), F.col("at.piece").alias("piece"), F.substring("name", start + by + 1, end - start).alias("text"))
    return placed.select(*rows.columns, key.alias("key")).distinct()


def staff_stored_twice(emp: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of staff whose names differ by at most ``edits`` characters and who are probably one person.

    They have the same phone number or, where one of them has none, live in the
    same town. Of two such names, one piece of the first stands unchanged in
    the second, so only names that share a piece are compared.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    rows = emp.where("employee_name IS NOT NULL").select(
        F.col("assigned_employee_id").alias("id"),
        comparable_name(F.col("employee_name")).alias("name"),
        F.nullif(digits, F.lit("")).alias("phone"),
        folded("town_name").alias("town"),
    )

    def alike(first: DataFrame, second: DataFrame, contact: str) -> DataFrame:
        a = _pieces(first.select("id", "name", contact), edits).select("key", contact, F.col("id").alias("a"), F.col("name").alias("name_a"))
        b = _places_of_pieces(second.select("id", "name", contact), edits).select("key", contact, F.col("id").alias("b"), F.col("name").alias("name_b"))
        distance = F.levenshtein("name_a", "name_b", edits)
        return a.join(b, ["key", contact]).where(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("employee_a"), F.greatest("a", "b").alias("employee_b"), distance.alias("name_distance")
        )

    found = alike(rows, rows, "phone").unionByName(alike(rows.where("phone IS NULL"), rows, "town"))
    return found.where("name_distance >= 0").distinct()
