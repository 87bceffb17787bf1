-- needs: load_agent_lists
SELECT value, count(*) AS lines FROM load_agent_lists GROUP BY value
