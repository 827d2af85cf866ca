"""People behind the patient ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.components import linked_groups

#: Details that, together with an equal name, mark the same person.
DETAILS = ("date_of_birth", "contact_number", "email", "insurance_number")


def duplicate_patients(dim_patient: DataFrame) -> DataFrame:
    """Patient ids of people who are registered under several ids.

    Two registrations match when the full name and one more detail are equal;
    matches are followed from registration to registration.  Missing and blank
    details match nothing, and phone numbers count by their digits.  Every
    registration is linked with the first one of equal details, so a name and
    birthday that very many share cost one link each and not one per pair.
    """
    values = {c: F.col(c).cast("string") for c in DETAILS}
    values["contact_number"] = F.regexp_replace("contact_number", "[^0-9]", "")
    details = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), v.alias("value")) for c, v in values.items()]))
    known = (dim_patient.where(r"patient_id IS NOT NULL AND full_name RLIKE '\\S'")
             .select("patient_id", "full_name", details.alias("detail"))
             .select("patient_id", "full_name", "detail.*").where(r"value RLIKE '\\S'").distinct())
    same = ["full_name", "kind", "value"]
    shared = (known.groupBy(*same).agg(F.min("patient_id").alias("b"), F.count(F.lit(1)).alias("ids"))
              .where("ids > 1").drop("ids"))
    links = known.join(shared, same).select(F.col("patient_id").alias("a"), "b").where("a != b").distinct()
    people = linked_groups(links).select(F.col("node").alias("patient_id"), F.col("first").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"))
    return people.join(sizes, "person_id").select("patient_id", "person_id", "registrations")
