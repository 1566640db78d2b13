"""A small CSV feed set that passes every gate, and helpers to run the pipeline on it.

All names, contacts and ids below are made up for the tests.
"""

from __future__ import annotations

import json
import os

PATIENTS_CSV = """patient_id,first_name,last_name,gender,date_of_birth,email,phone_number,insurance_type,registration_date
1001,Ada,Stone,F,1980-02-29,ada@example.org,555-0101,PRIVATE,2022-01-15
1002,Ben,"Ruiz, Jr",M,1955-07-01,ben@example.org,001-555-0102x7,MEDICARE,2022-01-20
1003,Cam,Ito,,unknown,,,,2023-06-01
1004,Dee,Park,F,2019-12-31,dee@example.org,555-0104,SELF_PAY,2023-06-30
"""

ENCOUNTERS_CSV = """encounter_id,patient_id,encounter_timestamp,encounter_type,diagnosis,doctor_id,hospital_unit,status
ENC00001,1001,2025-03-01 08:00:00,OUTPATIENT,Hypertension,DR100,CARDIOLOGY,COMPLETED
ENC00002,1001,2025-03-01 17:30:00,OUTPATIENT,Hypertension,DR100,CARDIOLOGY,CANCELLED
ENC00003,1002,2025-12-31 23:59:59,EMERGENCY,Fracture,DR101,ORTHOPEDICS,IN_PROGRESS
ENC00004,1003,not-a-time,INPATIENT,Asthma,,,
"""

TREATMENTS_CSV = """treatment_id,encounter_id,procedure_name,procedure_date,cost,status
TRT0001,ENC00001,MRI,2025-03-01,1000.10,COMPLETED
TRT0002,ENC00002,MRI,2025-03-02,500.20,COMPLETED
TRT0003,ENC00001,MRI,2025-03-03,250.00,CANCELLED
TRT0004,ENC00003,MRI,2026-01-01,300.00,
TRT0005,ENC00003,X-RAY,2026-01-01,,COMPLETED
TRT0006,ENC00004,SURGERY,2026-01-02,9000.00,CANCELLED
TRT0007,ENC00004,BLOOD TEST,2026-01-03,200.00,SCHEDULED
"""

GOLDEN = {"patients": PATIENTS_CSV, "encounters": ENCOUNTERS_CSV, "treatments": TREATMENTS_CSV}


def write_feeds(root: str, feeds: dict[str, str] | None = None) -> str:
    """Write the feeds as CSV files and a configuration for the local profile; returns its path."""
    feeds = {**GOLDEN, **(feeds or {})}
    os.makedirs(f"{root}/raw", exist_ok=True)
    config = {"local_output_path": f"{root}/out", "profile": "local"}
    for name, text in feeds.items():
        path = f"{root}/raw/{name}.csv"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
        config[f"local_raw_{name}"] = path
    config_path = f"{root}/pipeline.json"
    with open(config_path, "w", encoding="utf-8") as fh:
        json.dump(config, fh)
    return config_path


def change_line(text: str, old: str, new: str) -> str:
    assert old in text
    return text.replace(old, new, 1)


def add_line(text: str, line: str) -> str:
    return text + line + "\n"
