SELECT encounter_procedure_id, encounter_id, procedure_id, procedure_date_key FROM fact_procedures
