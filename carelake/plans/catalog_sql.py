"""Reference SQL (DuckDB dialect) stating what catalog queries return.

Each constant is an independent statement of one query over the raw feeds registered as
views ``patients``, ``encounters`` and ``treatments``. Tests run it in DuckDB and compare
the result with the Spark query. Generated data, approximate counts, lineage with file
names and run times, and the layered jobs have no entry here.
"""

from __future__ import annotations

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

TYPED_PATIENTS = f"""typed_patients AS (
  SELECT patient_id, first_name, last_name, gender,
         {_DATE.format(c='date_of_birth')} AS date_of_birth,
         email, phone_number, insurance_type,
         {_DATE.format(c='registration_date')} AS registration_date
  FROM patients)"""

TYPED_ENCOUNTERS = f"""typed_encounters AS (
  SELECT encounter_id, patient_id,
         {_TS.format(c='encounter_timestamp')} AS encounter_timestamp,
         encounter_type, diagnosis, doctor_id, hospital_unit, status
  FROM encounters)"""

SILVER_PATIENTS_CTE = """silver_patients AS (
  SELECT patient_id, first_name, last_name, coalesce(gender, 'UNKNOWN') AS gender, date_of_birth,
         email, phone_number, coalesce(insurance_type, 'UNKNOWN') AS insurance_type, registration_date
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY
                first_name ASC NULLS LAST, last_name ASC NULLS LAST, gender ASC NULLS LAST,
                date_of_birth ASC NULLS LAST, email ASC NULLS LAST, phone_number ASC NULLS LAST,
                insurance_type ASC NULLS LAST, registration_date ASC NULLS LAST) AS rn
        FROM typed_patients WHERE patient_id IS NOT NULL)
  WHERE rn = 1)"""

SILVER_ENCOUNTERS_CTE = """silver_encounters AS (
  SELECT DISTINCT patient_id, encounter_id, encounter_timestamp, encounter_type, diagnosis,
         doctor_id, hospital_unit, status
  FROM typed_encounters
  WHERE patient_id IN (SELECT patient_id FROM silver_patients))"""

SILVER_TREATMENTS_CTE = """silver_treatments AS (
  SELECT DISTINCT encounter_id, treatment_id, procedure_name, procedure_date, cost, status,
         status = 'COMPLETED' AS is_billable
  FROM treatments
  WHERE encounter_id IN (SELECT encounter_id FROM silver_encounters))"""

FACT_ENCOUNTERS_CTE = """fact_encounters AS (
  SELECT encounter_id, patient_id, doctor_id, hospital_unit, encounter_type, diagnosis,
         encounter_timestamp, status
  FROM silver_encounters)"""

FACT_TREATMENTS_CTE = """fact_treatments AS (
  SELECT t.treatment_id, t.encounter_id, e.patient_id, e.hospital_unit, e.diagnosis,
         t.procedure_name, t.procedure_date, t.cost, t.status, t.is_billable
  FROM silver_treatments t JOIN silver_encounters e ON t.encounter_id = e.encounter_id)"""

DIM_PATIENT_CTE = """dim_patient AS (
  SELECT patient_id, first_name, last_name, gender, date_of_birth, insurance_type, registration_date
  FROM silver_patients)"""

_SILVER = ",\n".join([TYPED_PATIENTS, TYPED_ENCOUNTERS, SILVER_PATIENTS_CTE, SILVER_ENCOUNTERS_CTE])
_GOLD = ",\n".join([_SILVER, SILVER_TREATMENTS_CTE, FACT_ENCOUNTERS_CTE, FACT_TREATMENTS_CTE, DIM_PATIENT_CTE])


def with_ctes(ctes: str, body: str) -> str:
    """``WITH <ctes> <body>``: a statement over the shared typed, silver and gold CTEs."""
    return f"WITH {ctes}\n{body}"


TYPE_PATIENTS = with_ctes(TYPED_PATIENTS, "SELECT * FROM typed_patients")
TYPE_ENCOUNTERS = with_ctes(TYPED_ENCOUNTERS, "SELECT * FROM typed_encounters")
TYPE_TREATMENTS = "SELECT treatment_id, encounter_id, procedure_name, procedure_date, cost, status FROM treatments"

CHECK_NOT_NULL = """
SELECT 'patients' AS table_name, 'not_null' AS rule, 'patient_id' AS column_name,
       count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS violations FROM patients
UNION ALL
SELECT 'encounters', 'not_null', 'encounter_id', count(*) FILTER (WHERE encounter_id IS NULL)::BIGINT FROM encounters
UNION ALL
SELECT 'treatments', 'not_null', 'treatment_id', count(*) FILTER (WHERE treatment_id IS NULL)::BIGINT FROM treatments
"""


def _unique(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'unique' AS rule, '{key}' AS column_name, "
        f"(count(*) - count(DISTINCT {key}) - coalesce(max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END), 0))::BIGINT "
        f"AS violations FROM {table}"
    )


CHECK_UNIQUE = "\nUNION ALL\n".join(
    [_unique("patients", "patient_id"), _unique("encounters", "encounter_id"), _unique("treatments", "treatment_id")]
)

CHECK_ALLOWED_VALUES = """
SELECT 'encounters' AS table_name, 'allowed_values' AS rule, 'status' AS column_name,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('IN_PROGRESS', 'COMPLETED', 'CANCELLED'))::BIGINT
       AS violations FROM encounters
UNION ALL
SELECT 'treatments', 'allowed_values', 'status',
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('SCHEDULED', 'COMPLETED', 'CANCELLED'))::BIGINT
FROM treatments
"""

CHECK_POSITIVE = """
SELECT 'treatments' AS table_name, 'positive' AS rule, 'cost' AS column_name,
       count(*) FILTER (WHERE cost <= 0)::BIGINT AS violations FROM treatments
"""

CHECK_FOREIGN_KEY = """
WITH enc AS (SELECT DISTINCT encounter_id, patient_id FROM encounters),
     trt AS (SELECT DISTINCT treatment_id, encounter_id FROM treatments),
     known_patients AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
     clean_encounters AS (SELECT encounter_id FROM enc WHERE patient_id IN (SELECT patient_id FROM known_patients))
SELECT 'encounters' AS table_name, 'foreign_key' AS rule, 'patient_id' AS column_name,
       count(*) FILTER (WHERE patient_id IS NULL
                        OR patient_id NOT IN (SELECT patient_id FROM known_patients))::BIGINT AS violations
FROM enc
UNION ALL
SELECT 'treatments', 'foreign_key', 'encounter_id',
       count(*) FILTER (WHERE encounter_id IS NULL
                        OR encounter_id NOT IN (SELECT encounter_id FROM clean_encounters))::BIGINT
FROM trt
"""

QUALITY_REPORT = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (CHECK_NOT_NULL, CHECK_UNIQUE, CHECK_ALLOWED_VALUES, CHECK_POSITIVE,
                                    CHECK_FOREIGN_KEY)
)

DEDUPE_BY_KEY = with_ctes(
    TYPED_PATIENTS,
    """SELECT patient_id, first_name, last_name, gender, date_of_birth, email, phone_number, insurance_type,
       registration_date
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY patient_id ASC NULLS LAST,
        first_name ASC NULLS LAST, last_name ASC NULLS LAST, gender ASC NULLS LAST,
        date_of_birth ASC NULLS LAST, email ASC NULLS LAST, phone_number ASC NULLS LAST,
        insurance_type ASC NULLS LAST, registration_date ASC NULLS LAST) AS rn FROM typed_patients)
WHERE rn = 1""",
)

FILL_DEFAULTS = with_ctes(
    TYPED_PATIENTS,
    """SELECT patient_id, first_name, last_name, coalesce(gender, 'UNKNOWN') AS gender, date_of_birth, email,
       phone_number, coalesce(insurance_type, 'UNKNOWN') AS insurance_type, registration_date
FROM typed_patients""",
)

FLAG_BILLABLE = """SELECT treatment_id, encounter_id, procedure_name, procedure_date, cost, status,
       status = 'COMPLETED' AS is_billable FROM treatments"""


def _standard(c: str) -> str:
    return f"nullif(upper(trim({c})), '')"


STANDARDIZE_CATEGORIES = f"""SELECT encounter_id, patient_id, encounter_timestamp,
       CASE WHEN {_standard('encounter_type')} = 'OUT-PATIENT' THEN 'OUTPATIENT'
            ELSE {_standard('encounter_type')} END AS encounter_type,
       diagnosis, doctor_id, {_standard('hospital_unit')} AS hospital_unit, {_standard('status')} AS status
FROM encounters"""

FK_MATCHED = """SELECT * FROM treatments WHERE encounter_id IN (SELECT encounter_id FROM encounters)"""
FK_ORPHANS = """SELECT * FROM treatments
WHERE encounter_id IS NULL
   OR encounter_id NOT IN (SELECT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)"""

SILVER_PATIENTS = with_ctes(_SILVER, "SELECT * FROM silver_patients")
SILVER_ENCOUNTERS = with_ctes(_SILVER, "SELECT * FROM silver_encounters")
SILVER_TREATMENTS = with_ctes(",\n".join([_SILVER, SILVER_TREATMENTS_CTE]), "SELECT * FROM silver_treatments")

DIM_PATIENT = with_ctes(_GOLD, "SELECT * FROM dim_patient")
DIM_DOCTOR = with_ctes(_SILVER, "SELECT DISTINCT doctor_id FROM silver_encounters")
DIM_HOSPITAL_UNIT = with_ctes(_SILVER, "SELECT DISTINCT hospital_unit FROM silver_encounters")
DIM_DATE = with_ctes(
    _SILVER,
    """SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day
FROM (SELECT DISTINCT encounter_timestamp AS date FROM silver_encounters)""",
)
DIM_DATE_DAY = with_ctes(
    _SILVER,
    """SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day
FROM (SELECT DISTINCT CAST(encounter_timestamp AS DATE) AS date FROM silver_encounters)""",
)
FACT_ENCOUNTERS = with_ctes(_GOLD, "SELECT * FROM fact_encounters")
FACT_TREATMENTS = with_ctes(_GOLD, "SELECT * FROM fact_treatments")

KPI_ENCOUNTER_COUNTS = with_ctes(
    _GOLD,
    """SELECT hospital_unit, encounter_type, count(*)::BIGINT AS total_encounters
FROM fact_encounters GROUP BY hospital_unit, encounter_type""",
)
KPI_TREATMENT_COSTS = with_ctes(
    _GOLD,
    """SELECT procedure_name, sum(cost)::DOUBLE AS total_cost
FROM fact_treatments WHERE status = 'COMPLETED' GROUP BY procedure_name""",
)
KPI_CANCELLATION_RATE = with_ctes(
    _GOLD,
    """SELECT procedure_name, count(*)::BIGINT AS total_treatments,
       count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled_count,
       (count(*) FILTER (WHERE status = 'CANCELLED'))::DOUBLE / count(*) AS cancellation_rate
FROM fact_treatments GROUP BY procedure_name""",
)
KPI_REVENUE_LOSS = with_ctes(
    _GOLD,
    """SELECT procedure_name, sum(cost)::DOUBLE AS revenue_lost
FROM fact_treatments WHERE status = 'CANCELLED' GROUP BY procedure_name""",
)

PATIENT_DEMOGRAPHICS = with_ctes(
    _GOLD,
    """SELECT gender, insurance_type, age_band, count(*)::BIGINT AS patients
FROM (SELECT gender, insurance_type,
        CASE WHEN date_of_birth IS NULL OR date_of_birth > DATE '2026-01-01' THEN 'UNKNOWN'
             WHEN age <= 17 THEN '0-17' WHEN age <= 39 THEN '18-39' WHEN age <= 64 THEN '40-64'
             ELSE '65+' END AS age_band
      FROM (SELECT *, 2026 - year(date_of_birth)
                 - CASE WHEN 1 < month(date_of_birth) OR (1 = month(date_of_birth) AND 1 < day(date_of_birth))
                        THEN 1 ELSE 0 END AS age
            FROM dim_patient))
GROUP BY gender, insurance_type, age_band""",
)
REGISTRATION_TRENDS = with_ctes(
    _GOLD,
    """SELECT month, new_patients,
       (sum(new_patients) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
       AS cumulative_patients
FROM (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*)::BIGINT AS new_patients
      FROM dim_patient WHERE registration_date IS NOT NULL GROUP BY 1)""",
)
HOSPITAL_VISITS = with_ctes(
    _GOLD,
    """SELECT CAST(date_trunc('month', encounter_timestamp) AS DATE) AS month, hospital_unit,
       count(*)::BIGINT AS encounters, count(DISTINCT patient_id)::BIGINT AS patients
FROM fact_encounters GROUP BY 1, 2""",
)
ENCOUNTERS_PER_DEPARTMENT = with_ctes(
    _GOLD,
    "SELECT hospital_unit, count(*)::BIGINT AS total_encounters FROM fact_encounters GROUP BY hospital_unit",
)
ENCOUNTER_TYPE_DISTRIBUTION = with_ctes(
    _GOLD,
    """SELECT encounter_type, count(*)::BIGINT AS encounters,
       count(*)::DOUBLE / (SELECT count(*) FROM fact_encounters) AS share
FROM fact_encounters GROUP BY encounter_type""",
)
ENCOUNTER_CANCELLATION_RATE = with_ctes(
    _GOLD,
    """SELECT hospital_unit, count(*)::BIGINT AS total_encounters,
       count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled_count,
       (count(*) FILTER (WHERE status = 'CANCELLED'))::DOUBLE / count(*) AS cancellation_rate
FROM fact_encounters GROUP BY hospital_unit""",
)
BILLABLE_SPLIT = with_ctes(
    _GOLD,
    """SELECT is_billable, count(*)::BIGINT AS treatments, sum(cost)::DOUBLE AS total_cost
FROM fact_treatments GROUP BY is_billable""",
)
TOTAL_TREATMENT_REVENUE = with_ctes(
    _GOLD, "SELECT sum(cost) FILTER (WHERE is_billable)::DOUBLE AS total_revenue FROM fact_treatments"
)
DEPARTMENT_WORKLOAD = with_ctes(
    _GOLD,
    """SELECT e.hospital_unit, e.encounters, e.patients, e.doctors, coalesce(t.treatments, 0)::BIGINT AS treatments,
       CASE WHEN e.doctors = 0 THEN NULL ELSE e.encounters::DOUBLE / e.doctors END AS encounters_per_doctor
FROM (SELECT hospital_unit, count(*)::BIGINT AS encounters, count(DISTINCT patient_id)::BIGINT AS patients,
             count(DISTINCT doctor_id)::BIGINT AS doctors
      FROM fact_encounters GROUP BY hospital_unit) e
LEFT JOIN (SELECT hospital_unit, count(*)::BIGINT AS treatments FROM fact_treatments GROUP BY hospital_unit) t
  ON e.hospital_unit IS NOT DISTINCT FROM t.hospital_unit""",
)
FINANCIAL_INDICATORS = with_ctes(
    _GOLD,
    """SELECT hospital_unit, completed_cost, cancelled_cost, scheduled_cost, total_cost,
       CASE WHEN cancelled_cost IS NULL OR total_cost IS NULL OR total_cost = 0 THEN NULL
            ELSE cancelled_cost / total_cost END AS cancelled_share
FROM (SELECT hospital_unit,
             sum(cost) FILTER (WHERE status = 'COMPLETED')::DOUBLE AS completed_cost,
             sum(cost) FILTER (WHERE status = 'CANCELLED')::DOUBLE AS cancelled_cost,
             sum(cost) FILTER (WHERE status = 'SCHEDULED')::DOUBLE AS scheduled_cost,
             sum(cost)::DOUBLE AS total_cost
      FROM fact_treatments GROUP BY hospital_unit)""",
)

INGEST_ROW_COUNTS = """SELECT 'patients' AS dataset, count(*)::BIGINT AS rows FROM patients
UNION ALL SELECT 'encounters', count(*)::BIGINT FROM encounters
UNION ALL SELECT 'treatments', count(*)::BIGINT FROM treatments"""
RUN_STAGE_EXTRACT = INGEST_ROW_COUNTS

WRITE_TABLE = TYPE_TREATMENTS
WRITE_TABLE_APPEND = f"{TYPE_TREATMENTS}\nUNION ALL\n{TYPE_TREATMENTS}"

WRITE_BRONZE = """SELECT 'bronze_patients' AS table_name, count(*)::BIGINT AS rows FROM patients
UNION ALL SELECT 'bronze_encounters', count(*)::BIGINT FROM encounters
UNION ALL SELECT 'bronze_treatments', count(*)::BIGINT FROM treatments"""

WRITE_SILVER = with_ctes(
    ",\n".join([_SILVER, SILVER_TREATMENTS_CTE]),
    """SELECT 'silver_patients' AS table_name, count(*)::BIGINT AS rows FROM silver_patients
UNION ALL SELECT 'silver_encounters', count(*)::BIGINT FROM silver_encounters
UNION ALL SELECT 'silver_treatments', count(*)::BIGINT FROM silver_treatments""",
)

WRITE_GOLD = with_ctes(
    _GOLD,
    """SELECT 'gold_dim_patients' AS table_name, count(*)::BIGINT AS rows FROM dim_patient
UNION ALL SELECT 'gold_dim_doctor', count(DISTINCT doctor_id)::BIGINT
          + max(CASE WHEN doctor_id IS NULL THEN 1 ELSE 0 END)::BIGINT FROM silver_encounters
UNION ALL SELECT 'gold_dim_hospital_unit', count(DISTINCT hospital_unit)::BIGINT
          + max(CASE WHEN hospital_unit IS NULL THEN 1 ELSE 0 END)::BIGINT FROM silver_encounters
UNION ALL SELECT 'gold_dim_date', count(DISTINCT encounter_timestamp)::BIGINT
          + max(CASE WHEN encounter_timestamp IS NULL THEN 1 ELSE 0 END)::BIGINT FROM silver_encounters
UNION ALL SELECT 'gold_fact_encounters', count(*)::BIGINT FROM fact_encounters
UNION ALL SELECT 'gold_fact_treatments', count(*)::BIGINT FROM fact_treatments""",
)

SILVER_REJECTS = with_ctes(
    TYPED_ENCOUNTERS,
    """, known AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
enc AS (SELECT DISTINCT encounter_id, patient_id FROM typed_encounters),
kept_enc AS (SELECT encounter_id FROM enc WHERE patient_id IN (SELECT patient_id FROM known)),
trt AS (SELECT DISTINCT treatment_id, encounter_id FROM treatments)
SELECT 'patients' AS table_name, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS key, count(*)::BIGINT AS rows
FROM patients WHERE patient_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'patients', 'repeated_key', CAST(patient_id AS VARCHAR), (count(*) - 1)::BIGINT
FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'encounters', 'repeated_key', encounter_id, (count(*) - 1)::BIGINT
FROM encounters WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1
UNION ALL
SELECT 'encounters', 'orphan', encounter_id, 1::BIGINT FROM enc
WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM known)
UNION ALL
SELECT 'treatments', 'repeated_key', treatment_id, (count(*) - 1)::BIGINT
FROM treatments WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1
UNION ALL
SELECT 'treatments', 'orphan', treatment_id, 1::BIGINT FROM trt
WHERE encounter_id IS NULL OR encounter_id NOT IN (SELECT encounter_id FROM kept_enc)""",
)

TREATMENT_LEAD_TIME = with_ctes(
    _GOLD,
    """SELECT procedure_name, lead_band, count(*)::BIGINT AS treatments
FROM (SELECT t.procedure_name,
             CASE WHEN d IS NULL THEN 'UNKNOWN' WHEN d < 0 THEN 'before' WHEN d = 0 THEN 'same day'
                  WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' ELSE '31+' END AS lead_band
      FROM (SELECT t.procedure_name,
                   date_diff('day', CAST(e.encounter_timestamp AS DATE), t.procedure_date) AS d
            FROM fact_treatments t JOIN fact_encounters e ON t.encounter_id = e.encounter_id) t)
GROUP BY procedure_name, lead_band""",
)

DOCTOR_MONTHLY_LOAD = with_ctes(
    _GOLD,
    """SELECT doctor_id, CAST(date_trunc('month', encounter_timestamp) AS DATE) AS month,
       count(*)::BIGINT AS encounters, count(DISTINCT patient_id)::BIGINT AS patients,
       (count(*) FILTER (WHERE status = 'CANCELLED'))::DOUBLE / count(*) AS cancelled_share
FROM fact_encounters GROUP BY 1, 2""",
)

UNIT_PROCEDURE_MIX = with_ctes(
    _GOLD,
    """SELECT hospital_unit, procedure_name, treatments, total_cost,
       CASE WHEN total_cost IS NULL OR unit_cost IS NULL OR unit_cost = 0 THEN NULL
            ELSE total_cost / unit_cost END AS cost_share
FROM (SELECT *, sum(total_cost) OVER (PARTITION BY hospital_unit) AS unit_cost
      FROM (SELECT hospital_unit, procedure_name, count(*)::BIGINT AS treatments, sum(cost)::DOUBLE AS total_cost
            FROM fact_treatments GROUP BY hospital_unit, procedure_name))""",
)

PATIENT_TIMELINE = with_ctes(
    _GOLD,
    """SELECT p.patient_id, v.first_encounter, v.last_encounter, coalesce(v.encounters, 0)::BIGINT AS encounters,
       coalesce(c.treatments, 0)::BIGINT AS treatments, c.billable_cost
FROM dim_patient p
LEFT JOIN (SELECT patient_id, min(encounter_timestamp) AS first_encounter, max(encounter_timestamp) AS last_encounter,
                  count(*) AS encounters FROM fact_encounters GROUP BY patient_id) v ON p.patient_id = v.patient_id
LEFT JOIN (SELECT patient_id, count(*) AS treatments, sum(cost) FILTER (WHERE is_billable)::DOUBLE AS billable_cost
           FROM fact_treatments GROUP BY patient_id) c ON p.patient_id = c.patient_id""",
)

READMISSIONS = with_ctes(
    _GOLD,
    """, visits AS (SELECT DISTINCT patient_id, encounter_timestamp AS t FROM fact_encounters
                WHERE status IS DISTINCT FROM 'CANCELLED' AND encounter_timestamp IS NOT NULL
                  AND patient_id IS NOT NULL),
following AS (SELECT patient_id, t, lead(t) OVER (PARTITION BY patient_id ORDER BY t) AS next_time FROM visits),
idx AS (SELECT e.hospital_unit, e.encounter_timestamp, f.next_time
        FROM fact_encounters e JOIN following f ON e.patient_id = f.patient_id AND e.encounter_timestamp = f.t
        WHERE e.status = 'COMPLETED')
SELECT hospital_unit, CAST(date_trunc('month', encounter_timestamp) AS DATE) AS month,
       count(*)::BIGINT AS completed_encounters,
       count(*) FILTER (WHERE next_time <= encounter_timestamp + INTERVAL 30 DAY)::BIGINT AS readmissions,
       (count(*) FILTER (WHERE next_time <= encounter_timestamp + INTERVAL 30 DAY))::DOUBLE / count(*)
       AS readmission_rate
FROM idx GROUP BY 1, 2""",
)

LENGTH_OF_STAY = with_ctes(
    _GOLD,
    """SELECT e.hospital_unit, e.encounter_type, count(*)::BIGINT AS encounters,
       avg(date_diff('day', CAST(e.encounter_timestamp AS DATE), t.last_date))::DOUBLE AS avg_stay_days,
       min(date_diff('day', CAST(e.encounter_timestamp AS DATE), t.last_date))::INTEGER AS min_stay_days,
       max(date_diff('day', CAST(e.encounter_timestamp AS DATE), t.last_date))::INTEGER AS max_stay_days
FROM fact_encounters e
JOIN (SELECT encounter_id, max(procedure_date) AS last_date FROM fact_treatments
      WHERE procedure_date IS NOT NULL GROUP BY encounter_id) t ON e.encounter_id = t.encounter_id
WHERE e.encounter_timestamp IS NOT NULL
GROUP BY e.hospital_unit, e.encounter_type""",
)

CONTACT_CONFLICTS = """SELECT patient_id, count(*)::BIGINT AS rows, count(DISTINCT phone_number)::BIGINT AS phone_numbers,
       count(DISTINCT lower(email))::BIGINT AS emails
FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1"""

# Query name -> reference SQL, for every query whose result SQL can state exactly.
PATIENT_CHART = with_ctes(_GOLD, """
, entries AS (
  SELECT patient_id, encounter_timestamp::DATE AS entry_date, 'ENCOUNTER' AS entry_type, encounter_id AS entry_id,
         encounter_id, hospital_unit, diagnosis AS description, status, NULL::DOUBLE AS cost, encounter_timestamp AS seen_at
  FROM fact_encounters
  UNION ALL
  SELECT patient_id, procedure_date, 'TREATMENT', treatment_id, encounter_id, hospital_unit, procedure_name, status, cost, NULL
  FROM fact_treatments)
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY entry_date ASC NULLS LAST, entry_type, seen_at ASC NULLS LAST, entry_id) AS entry_no,
       entry_date, entry_type, entry_id, encounter_id, hospital_unit, description, status, cost
FROM entries
""")

CARE_EPISODES = with_ctes(_GOLD, """
, visits AS (
  SELECT encounter_id, patient_id, hospital_unit, encounter_timestamp AS seen_at,
         lag(encounter_timestamp) OVER (PARTITION BY patient_id ORDER BY encounter_timestamp, encounter_id) AS previous
  FROM fact_encounters WHERE encounter_timestamp IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'),
numbered AS (
  SELECT *, sum(CASE WHEN previous IS NULL OR seen_at > previous + INTERVAL 720 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY seen_at, encounter_id) AS episode
  FROM visits),
costs AS (SELECT encounter_id, sum(cost) AS cost FROM fact_treatments WHERE is_billable GROUP BY encounter_id)
SELECT patient_id, min(seen_at) AS episode_start, max(seen_at) AS episode_end, count(*) AS encounters,
       count(DISTINCT hospital_unit) AS units, sum(cost) AS billable_cost
FROM numbered LEFT JOIN costs USING (encounter_id)
GROUP BY patient_id, episode
""")

REFERENCE_SQL = {
    "type_patients": TYPE_PATIENTS,
    "type_encounters": TYPE_ENCOUNTERS,
    "type_treatments": TYPE_TREATMENTS,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_allowed_values": CHECK_ALLOWED_VALUES,
    "check_positive": CHECK_POSITIVE,
    "check_foreign_key": CHECK_FOREIGN_KEY,
    "quality_report": QUALITY_REPORT,
    "dedupe_by_key": DEDUPE_BY_KEY,
    "fill_defaults": FILL_DEFAULTS,
    "flag_billable": FLAG_BILLABLE,
    "standardize_categories": STANDARDIZE_CATEGORIES,
    "fk_matched": FK_MATCHED,
    "fk_orphans": FK_ORPHANS,
    "silver_patients": SILVER_PATIENTS,
    "silver_encounters": SILVER_ENCOUNTERS,
    "silver_treatments": SILVER_TREATMENTS,
    "dim_patient": DIM_PATIENT,
    "dim_doctor": DIM_DOCTOR,
    "dim_hospital_unit": DIM_HOSPITAL_UNIT,
    "dim_date": DIM_DATE,
    "dim_date_day": DIM_DATE_DAY,
    "fact_encounters": FACT_ENCOUNTERS,
    "fact_treatments": FACT_TREATMENTS,
    "kpi_encounter_counts": KPI_ENCOUNTER_COUNTS,
    "kpi_treatment_costs": KPI_TREATMENT_COSTS,
    "kpi_cancellation_rate": KPI_CANCELLATION_RATE,
    "kpi_revenue_loss": KPI_REVENUE_LOSS,
    "patient_demographics": PATIENT_DEMOGRAPHICS,
    "registration_trends": REGISTRATION_TRENDS,
    "hospital_visits": HOSPITAL_VISITS,
    "encounters_per_department": ENCOUNTERS_PER_DEPARTMENT,
    "encounter_type_distribution": ENCOUNTER_TYPE_DISTRIBUTION,
    "encounter_cancellation_rate": ENCOUNTER_CANCELLATION_RATE,
    "billable_split": BILLABLE_SPLIT,
    "total_treatment_revenue": TOTAL_TREATMENT_REVENUE,
    "department_workload": DEPARTMENT_WORKLOAD,
    "financial_indicators": FINANCIAL_INDICATORS,
    "ingest_row_counts": INGEST_ROW_COUNTS,
    "run_stage_extract": RUN_STAGE_EXTRACT,
    "write_table": WRITE_TABLE,
    "write_table_append": WRITE_TABLE_APPEND,
    "write_bronze": WRITE_BRONZE,
    "write_silver": WRITE_SILVER,
    "write_gold": WRITE_GOLD,
    "silver_rejects": SILVER_REJECTS,
    "treatment_lead_time": TREATMENT_LEAD_TIME,
    "doctor_monthly_load": DOCTOR_MONTHLY_LOAD,
    "unit_procedure_mix": UNIT_PROCEDURE_MIX,
    "patient_timeline": PATIENT_TIMELINE,
    "readmissions": READMISSIONS,
    "patient_chart": PATIENT_CHART,
    "care_episodes": CARE_EPISODES,
    "length_of_stay": LENGTH_OF_STAY,
    "contact_conflicts": CONTACT_CONFLICTS,
}
