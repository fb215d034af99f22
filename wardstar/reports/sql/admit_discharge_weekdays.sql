SELECT type_name AS encounter_type,
       coalesce(dayname(encounter_date), 'Unknown') AS admit_day,
       coalesce(dayname(discharge_date), 'Unknown') AS discharge_day,
       coalesce(isodow(encounter_date) > 5, false) AS weekend_admit,
       coalesce(isodow(discharge_date) > 5, false) AS weekend_discharge,
       count(*) AS encounter_count,
       count(*) FILTER (encounter_date::DATE = discharge_date::DATE) AS same_day_count
FROM facts GROUP BY 1, 2, 3, 4, 5
