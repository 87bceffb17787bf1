-- The staged cities and localities together.
-- needs: stage_cities, staged_localities
SELECT city FROM stage_cities UNION SELECT city FROM staged_localities
