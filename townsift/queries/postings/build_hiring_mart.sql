-- needs: repost_families, resolve_employer_names, stage_cities
-- apart: extract_detail_fields
SELECT date_trunc('week', make_timestamp(epoch_us(first_seen)))::DATE AS week,
       coalesce(employer, 'UNKNOWN') AS employer,
       CASE WHEN place <> '' AND place IN (SELECT city FROM stage_cities) THEN place ELSE 'OTHER' END AS city,
       coalesce(contract_type, 'UNKNOWN') AS contract_type,
       count(*) AS vacancies, sum(family_size)::BIGINT AS postings
FROM (
    SELECT job_id, first_seen, company, family_size, trim(upper(split_part(location, ',', 1)), ' ') AS place
    FROM posting_catalog JOIN repost_families USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY family_id ORDER BY first_seen, job_id) = 1
)
LEFT JOIN resolve_employer_names USING (company)
LEFT JOIN extract_detail_fields USING (job_id)
GROUP BY 1, 2, 3, 4
