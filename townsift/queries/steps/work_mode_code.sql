SELECT search_id, remote_mode,
       MAP {'ALL': '', 'ONSITE': '1', 'HYBRID': '2', 'REMOTE': '3'}[remote_mode] AS code,
       MAP {'ALL': '', 'ON-SITE': '1', 'REMOTE': '2', 'HYBRID': '3'}[remote_mode] AS simple_code
FROM searches
