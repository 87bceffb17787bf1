SELECT DISTINCT job_id, 'https://jobs.example.com/posting/' || job_id AS url FROM detail_pages
