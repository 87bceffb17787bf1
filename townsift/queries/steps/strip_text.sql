-- needs: validate_searches
SELECT search_id, title, location FROM validate_searches
