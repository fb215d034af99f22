-- The terms in which the other statements are written. -1 is the Unknown member.
WITH
payable AS (
    SELECT * FROM billing WHERE claim_status <> 'Denied'
),
-- Encounters and edits, each with whether the fact can hold it.
screened AS (
    SELECT *,
           encounter_type IS NOT NULL
           AND coalesce(year(encounter_date) BETWEEN 2023 AND 2027, true)
           AND coalesce(year(discharge_date) BETWEEN 2023 AND 2027, true) AS loadable
    FROM (FROM encounters UNION ALL BY NAME SELECT DISTINCT * FROM encounter_changes)
),
current_visits AS (
    SELECT * FROM screened
    WHERE change_id IS NULL OR loadable
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
-- Encounters as extracted and as they now stand, with everything that follows from one row.
described AS (
    WITH versions AS (
        SELECT 'extract' AS version, * FROM screened WHERE change_id IS NULL
        UNION ALL
        SELECT 'current', * FROM current_visits
    )
    SELECT *,
           coalesce(strftime(encounter_date, '%Y%m%d')::INT, -1) AS admit_date_key,
           coalesce(strftime(discharge_date, '%Y%m%d')::INT, -1) AS discharge_date_key,
           if(encounter_type IN ('Outpatient', 'Inpatient', 'ER'), encounter_type, 'Unknown')
               AS type_name,
           encounter_type IS NOT DISTINCT FROM 'Inpatient' AS is_inpatient,
           is_inpatient AND discharge_date IS NOT NULL AS is_index,
           epoch_us(discharge_date) - epoch_us(encounter_date) AS stay_us,
           (sign(stay_us) * ((abs(stay_us) + 18000000) // 36000000) * 0.01)::DECIMAL(10, 2)
               AS hours,
           epoch_us(next_start) - epoch_us(discharge_date) AS gap_us,
           (gap_us // 86400000000)::INT AS days_to_next,
           is_inpatient AND coalesce(gap_us <= 30 * 86400000000, false) AS readmitted
    FROM (
        SELECT *,
               (SELECT min(other.encounter_date) FROM versions other
                WHERE other.version = this.version AND other.patient_id = this.patient_id
                  AND other.encounter_id <> this.encounter_id
                  AND other.encounter_date > this.discharge_date) AS next_start
        FROM versions this
    )
),
visits AS (
    SELECT * FROM described WHERE version = 'extract'
),
current_facts AS (
    SELECT * FROM described WHERE version = 'current' AND loadable
),
attributed_visits AS (
    SELECT visits.*, specialty_name, date_trunc('month', encounter_date)::DATE AS month
    FROM visits JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
),
facts AS (
    SELECT v.* EXCLUDE (patient_id, provider_id, department_id),
           v.patient_id AS source_patient_id,
           coalesce(patient.patient_id, -1) AS patient_id,
           coalesce(provider.provider_id, -1) AS provider_id,
           coalesce(specialty.specialty_id, -1) AS specialty_id,
           if(specialty.specialty_id <> -1, specialty.specialty_name, 'Unknown')
               AS specialty_name,
           coalesce(unit.department_id, -1) AS department_id,
           coalesce(home.department_id, -1) AS home_department_id,
           patient.date_of_birth,
           coalesce(date_trunc('month', encounter_date)::DATE, DATE '1900-01-01') AS month,
           (SELECT count(*) FROM encounter_diagnoses c WHERE c.encounter_id = v.encounter_id)::INT
               AS diagnosis_count,
           (SELECT count(*) FROM encounter_procedures c WHERE c.encounter_id = v.encounter_id)::INT
               AS procedure_count,
           (SELECT count(*) FROM payable c WHERE c.encounter_id = v.encounter_id)::INT AS claims,
           (SELECT coalesce(sum(claim_amount), 0) FROM payable c
            WHERE c.encounter_id = v.encounter_id)::DECIMAL(14, 2) AS claimed,
           (SELECT coalesce(sum(allowed_amount), 0) FROM payable c
            WHERE c.encounter_id = v.encounter_id)::DECIMAL(14, 2) AS revenue
    FROM visits v
    LEFT JOIN patients patient ON patient.patient_id = v.patient_id
    LEFT JOIN providers provider ON provider.provider_id = v.provider_id
    LEFT JOIN specialties specialty ON specialty.specialty_id = provider.specialty_id
    LEFT JOIN departments unit ON unit.department_id = v.department_id
    LEFT JOIN departments home ON home.department_id = provider.department_id
    WHERE loadable
),
fact_ids AS (
    SELECT encounter_id FROM screened WHERE change_id IS NULL AND loadable
),
fact_diagnoses AS (
    SELECT encounter_id, diagnosis_id, min(diagnosis_sequence) AS diagnosis_sequence
    FROM encounter_diagnoses
    SEMI JOIN fact_ids USING (encounter_id) SEMI JOIN diagnosis_codes USING (diagnosis_id)
    GROUP BY ALL
),
fact_procedures AS (
    SELECT *, coalesce(strftime(procedure_date, '%Y%m%d')::INT, -1) AS procedure_date_key
    FROM encounter_procedures
    SEMI JOIN fact_ids USING (encounter_id) SEMI JOIN procedure_codes USING (procedure_id)
    WHERE coalesce(year(procedure_date) BETWEEN 2023 AND 2027, true)
),
patient_states AS (
    SELECT *, first_name || ' ' || last_name AS full_name
    FROM (FROM patients UNION ALL BY NAME SELECT DISTINCT * FROM patient_changes)
),
current_patients AS (
    SELECT * FROM patient_states
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
current_providers AS (
    FROM (FROM providers UNION ALL BY NAME FROM provider_changes)
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
current_diagnoses AS (
    FROM (FROM encounter_diagnoses UNION ALL BY NAME FROM encounter_diagnosis_changes)
    QUALIFY row_number() OVER (
        PARTITION BY encounter_diagnosis_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
current_procedures AS (
    FROM (FROM encounter_procedures UNION ALL BY NAME FROM encounter_procedure_changes)
    QUALIFY row_number() OVER (
        PARTITION BY encounter_procedure_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
current_claims AS (
    FROM (FROM billing UNION ALL BY NAME FROM billing_changes)
    QUALIFY row_number() OVER (
        PARTITION BY billing_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
-- The facts with all six feeds applied.
refreshed_facts AS (
    SELECT fact.* REPLACE (coalesce(provider.provider_id, -1) AS provider_id),
           coalesce(specialties.specialty_id, -1) AS specialty_id,
           coalesce(date_trunc('month', encounter_date)::DATE, DATE '1900-01-01') AS month,
           (SELECT count(*) FROM current_diagnoses c WHERE c.encounter_id = fact.encounter_id)::INT
               AS diagnosis_count,
           (SELECT count(*) FROM current_procedures c WHERE c.encounter_id = fact.encounter_id)::INT
               AS procedure_count,
           coalesce(money.claims, 0)::INT AS claims,
           coalesce(money.claimed, 0)::DECIMAL(14, 2) AS claimed,
           coalesce(money.allowed, 0)::DECIMAL(14, 2) AS revenue
    FROM current_facts fact
    LEFT JOIN current_providers provider ON provider.provider_id = fact.provider_id
    LEFT JOIN specialties ON specialties.specialty_id = provider.specialty_id
    LEFT JOIN (SELECT encounter_id, count(*) AS claims, sum(claim_amount) AS claimed,
                      sum(allowed_amount) AS allowed
               FROM current_claims WHERE claim_status <> 'Denied' GROUP BY ALL) money
           ON money.encounter_id = fact.encounter_id
),
-- The four core reports on both models.
volume_report AS (
    SELECT 'source' AS model, month, specialty_name, encounter_type,
           count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
    FROM attributed_visits GROUP BY ALL
    UNION ALL
    SELECT 'star', month, specialty_name, type_name, count(*), count(DISTINCT patient_id)
    FROM facts GROUP BY month, specialty_id, specialty_name, type_name
),
pair_report AS (
    SELECT model, icd10_code, icd10_description, cpt_code, cpt_description,
           if(model = 'source', count(DISTINCT encounter_id), count(*)) AS encounter_count,
           row_number() OVER (
               PARTITION BY model
               ORDER BY encounter_count DESC,
                        icd10_code, cpt_code, icd10_description, cpt_description
           ) AS place
    FROM (
        SELECT 'source' AS model, encounter_id, diagnosis_id, procedure_id
        FROM encounter_diagnoses JOIN encounter_procedures USING (encounter_id)
        UNION ALL
        SELECT 'star', encounter_id, diagnosis_id, procedure_id
        FROM fact_diagnoses
        JOIN (SELECT DISTINCT encounter_id, procedure_id FROM fact_procedures) USING (encounter_id)
    )
    JOIN diagnosis_codes USING (diagnosis_id) JOIN procedure_codes USING (procedure_id)
    GROUP BY model, icd10_code, icd10_description, cpt_code, cpt_description
),
readmission_report AS (
    SELECT model, specialty_name, count(*) AS index_stays,
           count(*) FILTER (readmitted) AS readmissions,
           ((20000 * readmissions + index_stays) // (2 * index_stays) * 0.01)::DECIMAL(5, 2)
               AS readmission_rate_pct
    FROM (
        SELECT 'source' AS model, specialty_name, readmitted FROM attributed_visits WHERE is_index
        UNION ALL
        SELECT 'star', specialty_name, readmitted FROM facts WHERE is_index
    )
    GROUP BY model, specialty_name
),
revenue_report AS (
    SELECT 'source' AS model, month, specialty_name,
           sum(allowed_amount)::DECIMAL(24, 2) AS total_allowed, count(*) AS claim_count
    FROM attributed_visits JOIN payable USING (encounter_id) GROUP BY ALL
    UNION ALL
    SELECT 'star', month, specialty_name, sum(revenue)::DECIMAL(24, 2), sum(claims)::BIGINT
    FROM facts WHERE claims > 0 GROUP BY month, specialty_id, specialty_name
)
