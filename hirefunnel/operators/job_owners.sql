-- One company per job.
SELECT id AS job_id, min(company_id) AS company_id FROM job GROUP BY id
