-- needs: offer_counts
SELECT *, offers - lag(offers) OVER (PARTITION BY search_id ORDER BY day) AS change,
       avg(offers) OVER (PARTITION BY search_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS week_average
FROM (
    SELECT search_id, make_timestamp(epoch_us(fetched_at))::DATE AS day,
           last(offers ORDER BY fetched_at, page_id) AS offers
    FROM offer_counts
    WHERE offer_counts.offers IS NOT NULL
    GROUP BY ALL
)
