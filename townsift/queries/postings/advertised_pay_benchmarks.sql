-- needs: advertised_pay
SELECT coalesce(category, 'unlabelled') AS category, coalesce(seniority, 'unstated') AS seniority, currency,
       count(*) AS jobs, quantile_cont(pay, 0.25) AS p25, median(pay) AS median, quantile_cont(pay, 0.75) AS p75
FROM advertised_pay LEFT JOIN job_labels USING (job_id)
GROUP BY ALL
