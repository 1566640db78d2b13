"""Find people who are registered under several patient ids.

Two registrations name one person if they share the date of birth and their names differ by one
character at most. Names are not compared in pairs. Each name is filed under itself and under
what is left of it without its first, its second, ... character. Names that differ by one
inserted character meet where one is filed as it is; names that differ by one replaced
character meet where both lack the character at the same place. As equal names are merged
first, such a meeting holds a few names for each letter of the alphabet, even if a third of all
patients share one date of birth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.operators.joins import hot_keys, lookup


def person_names(patients: DataFrame) -> DataFrame:
    """(patient_id, who): distinct registrations with date of birth and name, for comparison.

    The name is first and last name in lower case without spaces. ``who`` is NULL where one
    of its parts is missing; such a row is recognised by its id alone.
    """
    name = F.replace(F.lower(F.concat("first_name", "last_name")), F.lit(" "), F.lit(""))
    known = F.col("date_of_birth").isNotNull() & name.isNotNull()
    who = F.when(known, F.struct(F.col("date_of_birth").alias("born"), name.alias("name")))
    return patients.where("patient_id IS NOT NULL").select("patient_id", who.alias("who")).distinct()


def similar_names(people: DataFrame) -> DataFrame:
    """Links (a, b) that connect all rows of ``people`` (id, born, name) with similar names.

    ``people`` must be distinct in (born, name). Names are similar if at most one character is
    inserted, removed or replaced. Not every similar pair gets a link of its own, but a chain
    of links joins each, and no link joins names without such a chain.
    """
    places = people.withColumn("place", F.explode(F.sequence(F.lit(0), F.char_length("name"))))
    # Place 0 stands for the whole name.
    rest = F.when(F.col("place") == 0, F.col("name")).otherwise(
        F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)"))
    )
    filed = places.select("id", "born", rest.alias("rest"), "place")
    alike = Window.partitionBy("born", "rest")
    same_place = Window.partitionBy("born", "rest", "place")
    whole = F.min(F.when(F.col("place") == 0, F.col("id"))).over(alike)
    met = filed.select(F.col("id").alias("a"), F.coalesce(whole, F.min("id").over(same_place)).alias("b"))
    return met.where("a != b").distinct()


def link_patients(patients: DataFrame) -> DataFrame:
    """(patient_id, person_id): every patient id with the least id of the same person.

    ``patients`` are typed rows. Rows with one patient_id are one person, as are those with
    equal dates of birth and similar names, and all that a chain of such rows connects. Rows
    without a patient_id are left out.
    """
    rows = person_names(patients)
    named = rows.where("who IS NOT NULL")
    first = named.groupBy("who").agg(F.min("patient_id").alias("first"))
    equal = lookup(named, first, "who", ["first"], hot=hot_keys(named, "who"), salt_by=["patient_id"])
    similar = similar_names(first.select(F.col("first").alias("id"), "who.born", "who.name"))
    links = equal.select(F.col("patient_id").alias("a"), F.col("first").alias("b")).where("a != b").union(similar)
    people = connected_components(links).withColumnRenamed("node", "patient_id")
    ids = rows.select("patient_id").distinct()
    return ids.join(people, "patient_id", "left").select("patient_id", F.coalesce("component", "patient_id").alias("person_id"))
