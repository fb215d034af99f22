SELECT provider_id, first_name || ' ' || last_name AS full_name, credential,
       coalesce(specialties.specialty_id, -1) AS specialty_id,
       coalesce(specialty_name, 'Unknown') AS specialty_name,
       coalesce(departments.department_id, -1) AS department_id,
       coalesce(department_name, 'Unknown') AS department_name
FROM providers LEFT JOIN specialties USING (specialty_id)
LEFT JOIN departments USING (department_id)
UNION ALL
SELECT -1, 'Unknown Provider', 'UNK', -1, 'Unknown', -1, 'Unknown'
WHERE -1 NOT IN (SELECT provider_id FROM providers)
