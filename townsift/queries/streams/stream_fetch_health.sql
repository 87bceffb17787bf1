SELECT to_timestamp((epoch_us(requested_at) // 300000000 - back) * 300) AS window_start, count(*) AS requests,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 400 AND 599 AND status <> 429) AS http_errors,
       count(*) FILTER (status IS NULL) AS connection_failures, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT url, attempt, requested_at, status, elapsed_ms, unnest([0, 1]) AS back FROM responses)
GROUP BY 1
