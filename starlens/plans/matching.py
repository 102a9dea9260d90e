"""Finding delivered names that are probably misspellings of stored people.

The star identifies people by exact name, so a misspelt name starts a second career. Comparing every new name with
every stored one would grow with the product of both. Instead each stored name is cut into ``max_edits + 1`` pieces.
So many edits at most leave one piece whole, and not moved far, so a new name only meets the stored
ones that share its birth date and such a piece. No match is lost, and every pair met is then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.columns import name_normal_form
from starlens.operators.joins import insert_if_absent
from starlens.plans.lines import valid_award_rows
from starlens.session import pin

PIECE_KEY = ["birth_date", "piece"]


def _start(length: Column, place: Column | int, pieces: int) -> Column:
    return F.floor(length * place / F.lit(pieces)).cast("int")


def _piece(text: Column, length: Column, place: int, start: Column, pieces: int) -> Column:
    """A hash of the text at ``start`` that is as long as piece ``place`` of a name of ``length`` code points."""
    size = _start(length, place + 1, pieces) - _start(length, place, pieces)
    return F.struct(F.xxhash64(length, F.lit(place), F.substring(text, start + 1, size)).alias("piece"))


def name_pieces(text: Column, max_edits: int) -> Column:
    """The ``max_edits + 1`` pieces of a stored name."""
    length, pieces = F.length(text), max_edits + 1
    return F.array(*[_piece(text, length, place, _start(length, place, pieces), pieces) for place in range(pieces)])


def possible_pieces(text: Column, max_edits: int) -> Column:
    """Pieces of which a stored name within ``max_edits`` of ``text`` shares at least one.

    Some whole piece has at most as many edits before it as there are pieces before it, and at most as many after it
    as there are pieces after it. Both bound how far it has moved, from the start and from the end of the name.
    """
    pieces = max_edits + 1

    def of_place(length: Column, place: int) -> Column:
        start, longer, after = _start(length, place, pieces), F.length(text) - length, max_edits - place
        low = F.greatest(start - place, start + longer - after, F.lit(0))
        high = F.least(start + place, start + longer + after)
        starts = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: _piece(text, length, place, at, pieces))

    lengths = F.sequence(F.greatest(F.length(text) - max_edits, F.lit(0)), F.length(text) + max_edits)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.concat(
        *[of_place(length, place) for place in range(pieces)]))))


def match_new_names(lines: DataFrame, winners: DataFrame, max_edits: int = 2) -> DataFrame:
    """Names of valid lines that are not stored, with each stored winner of the same birth date within ``max_edits``.

    ``edits`` counts the code points to insert, delete or replace between the normal forms of both names, so names that
    differ only in case, spacing or Unicode form have 0. ``lines`` counts the lines with that name and date.
    """
    dated = valid_award_rows(lines).where("birth_date IS NOT NULL").groupBy("name", "birth_date").agg(F.count("*").alias("lines"))
    new = pin(insert_if_absent(dated, winners, "name").withColumn("form", name_normal_form("name")))
    stored = winners.where("birth_date IS NOT NULL").join(new.select("birth_date").distinct(), "birth_date", "left_semi").select(
        "winner_id", F.col("name").alias("stored_name"), "birth_date", name_normal_form("name").alias("stored_form"))
    searched = new.select("*", F.inline(possible_pieces(F.col("form"), max_edits)))
    offered = stored.select("*", F.inline(name_pieces(F.col("stored_form"), max_edits)))
    # Both sides hold several rows a name, which size estimates miss, so neither may be broadcast.
    met = searched.join(offered.hint("merge"), PIECE_KEY).withColumn("edits", F.levenshtein("form", "stored_form", max_edits))
    return met.where("edits >= 0").select("name", "winner_id", "stored_name", "edits", "lines").distinct()
