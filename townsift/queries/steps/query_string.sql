SELECT search_id, replace(concat_ws('&',
    'keywords=' || url_encode(title),
    'location=' || url_encode(location),
    'distance=' || distance), '%20', '+') AS query
FROM searches
