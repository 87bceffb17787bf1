-- needs: fetch_runs
SELECT * EXCLUDE (run) FROM fetch_runs WHERE run = 1
