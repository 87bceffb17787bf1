SELECT locality, trim(upper(replace(locality, '*', '')), ' ') AS cleaned FROM raw_localities
