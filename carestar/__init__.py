"""carestar: hospital-operations analytics on Spark DataFrames.

Raw CSV extracts of patients, doctors, appointments, treatments and bills are
loaded as text, cleaned and deduplicated into staging models, shaped into a
star schema (three dimensions, three facts), checked for keys, references and
allowed values, and summarised into operational and financial KPIs.

Every step is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans the whole chain and the same code runs on a
laptop or a cluster.
"""

from carestar.plans.staging import RawTables, Staged, stage_all
from carestar.plans.marts import Star, build_star

__all__ = ["RawTables", "Staged", "stage_all", "Star", "build_star"]
