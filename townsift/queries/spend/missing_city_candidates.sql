-- needs: place_candidates
SELECT row_number() OVER (ORDER BY addresses DESC, candidate)::INT AS position, *
FROM place_candidates
QUALIFY position <= 100
