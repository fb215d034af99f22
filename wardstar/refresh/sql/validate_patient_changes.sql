WITH edits AS (
    SELECT *,
           coalesce(
               (SELECT min(holder.patient_id) FROM patients holder WHERE holder.mrn = edit.mrn),
               (SELECT first(other.patient_id ORDER BY other.changed_at, other.change_id)
                FROM patient_changes other WHERE other.mrn = edit.mrn)) AS owner_id
    FROM (SELECT DISTINCT * FROM patient_changes) edit
),
findings AS (
    SELECT change_id, patient_id,
           length(first_name) > 100 AS first_name_length,
           length(last_name) > 100 AS last_name_length,
           length(gender) > 1 AS gender_length, length(mrn) > 20 AS mrn_length,
           owner_id <> patient_id AS mrn_unique
    FROM edits
)
SELECT change_id, rule_name, patient_id
FROM (UNPIVOT findings ON * EXCLUDE (change_id, patient_id) INTO NAME rule_name VALUE broken)
WHERE broken
