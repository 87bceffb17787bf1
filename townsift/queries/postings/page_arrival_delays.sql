-- needs: stored_pages
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, count(*) AS pages,
       count(*) FILTER (make_timestamp(epoch_us(stored_at))::DATE > make_timestamp(epoch_us(fetched_at))::DATE)
           AS stored_on_a_later_day,
       max(epoch_us(stored_at) // 1000000 - epoch_us(fetched_at) // 1000000) AS max_delay_seconds,
       max(stored_at) AS complete_at
FROM stored_pages
GROUP BY 1
