SELECT *, diagnosis_sequence = 1 AS is_primary FROM fact_diagnoses
