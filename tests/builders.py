"""Small input tables written by the tests themselves.

Every value here is made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime

from boxscore.sources.tables import SCHEMAS

LOADED = datetime(2019, 7, 10, 8, 0, 0)


def answer(survey_id, question_key, value, received=date(2019, 7, 4), *, service_code="IN",
           discharge=date(2019, 7, 1), account_key=1, patient_key=1, physician_key=1,
           department_key=1, loaded_at=LOADED):
    """One responses row in schema order."""
    return (survey_id, question_key, service_code, value, received, discharge, account_key,
            patient_key, physician_key, department_key, loaded_at)


def instrument_questions():
    """questions rows for the 50 instrument keys plus the unit question."""
    from boxscore.config import INPATIENT
    keys = list(INPATIENT.questions) + [96]
    return [(k, f"Q{k}", "IN") for k in keys]


def write_tables(spark, **rows) -> str:
    """Write every input table (empty unless given) below a new folder; return the folder."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        if name == "goals":
            continue
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
