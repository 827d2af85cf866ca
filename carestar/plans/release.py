"""A copy of the star schema that may leave the hospital.

Ids become keyed one-way codes (HMAC-SHA-256), equal in every table, so the
tables still join.  Without the secret, nobody can find an id's code by trying.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.plans.marts import dim_date

#: Personal details that a release leaves out, by mart.
LEFT_OUT = {
    "dim_patient": ("first_name", "last_name", "full_name", "contact_number", "address", "email", "insurance_number"),
    "dim_doctor": ("phone_number", "email"),
    "fct_treatments": ("description",),
}
#: Ids that identify a person or their records, with the names of their codes.
CODES = {"patient_id": "patient_code", "appointment_id": "appointment_code", "treatment_id": "treatment_code", "bill_id": "bill_code"}
MARTS = ("dim_patient", "dim_doctor", "dim_date", "fct_appointments", "fct_treatments", "fct_billing")


def coder(secret: bytes):
    """A function from an id column to its codes; NULL stays NULL.

    The codes are made in Python, because Spark writes the constants of SQL
    expressions, and so the secret, into its plans and event logs.
    """
    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else hmac.digest(secret, x.encode(), "sha256").hex())
    return code


def released_marts(star, secret: bytes, names: Iterable[str] = MARTS) -> dict[str, DataFrame]:
    """The marts, all six by default, with codes for ids, the year for a date of birth and no other personal details."""
    if not secret:
        raise ValueError("a release needs a secret")
    code, released = coder(secret), {}
    for name in names:
        df = getattr(star, name)
        columns = []
        for c in df.columns:
            if c in CODES:
                columns.append(code(c).alias(CODES[c]))
            elif c == "date_of_birth":
                columns.append(F.year(c).alias("birth_year"))
            elif c not in LEFT_OUT.get(name, ()):
                columns.append(F.col(c))
        released[name] = df.select(*columns)
    return released


def released_calendar(release: dict[str, DataFrame]) -> DataFrame:
    """The date dimension of the other five released marts, which hold all of its dates."""
    dates = {"fct_appointments": "appointment_date", "fct_treatments": "treatment_date", "fct_billing": "bill_date"}
    return dim_date(*[release[name].withColumnRenamed("date_key", c) for name, c in dates.items()], release["dim_patient"])
