SELECT if(date_of_birth <= encounter_date,
          year(age(encounter_date, date_of_birth::TIMESTAMP)) // 10 * 10, -1)::INT AS age_band,
       type_name AS encounter_type, count(*) AS encounter_count, count(hours) AS timed_encounters,
       coalesce(sum(hours), 0)::DECIMAL(24, 2) AS total_stay_hours,
       sum(revenue)::DECIMAL(24, 2) AS total_allowed
FROM facts GROUP BY 1, 2
