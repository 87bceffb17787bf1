-- needs: place_candidates
-- DuckDB measures edits in bytes, so each pair's other characters are first mapped to unused one-byte ones.
WITH pairs AS (
    SELECT candidate, city, addresses,
           coalesce(array_to_string(list_distinct(regexp_extract_all(candidate || city, '[^\x00-\x7f]')), ''), '')
               AS wide
    FROM place_candidates JOIN city_names ON length(city) >= 6 AND abs(length(city) - length(candidate)) <= 2
), measured AS (
    SELECT candidate, city,
           levenshtein(translate(candidate, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(city, wide, 'abcdefghijklmnopqrstuvwxyz'))::INT AS distance,
           addresses
    FROM pairs
)
SELECT * FROM measured
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY distance, city DESC) = 1
